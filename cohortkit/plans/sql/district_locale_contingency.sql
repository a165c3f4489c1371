-- Districts per math label and short locale type (text between the first '-' and the next ':').
with q as (
  select
  quantile_cont(loss_pct_math, 0.25) as q1_math, quantile_cont(loss_pct_math, 0.75) as q3_math,
  quantile_cont(loss_pct_reading, 0.25) as q1_reading, quantile_cont(loss_pct_reading, 0.75) as q3_reading,
  quantile_cont(loss_pct_all, 0.25) as q1_all, quantile_cont(loss_pct_all, 0.75) as q3_all
  from district_periods
),
lab as (
  select d.*,
  case when loss_pct_math is null then null when loss_pct_math < q1_math then -1 when loss_pct_math > q3_math then 1 else 0 end as label_math,
  case when loss_pct_reading is null then null when loss_pct_reading < q1_reading then -1 when loss_pct_reading > q3_reading then 1 else 0 end as label_reading,
  case when loss_pct_all is null then null when loss_pct_all < q1_all then -1 when loss_pct_all > q3_all then 1 else 0 end as label_all
  from district_periods d, q
)
select label_math,
  case when regexp_matches(locale, '^[^-]*-([^:]*):') then regexp_extract(locale, '^[^-]*-([^:]*):', 1) end as locale_short,
  count(*) as districts
from lab group by all
