-- Districts per subject and label with display text.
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
),
long as (
  select 'math' as subject, label_math as label from lab
  union all
  select 'reading' as subject, label_reading as label from lab
  union all
  select 'all' as subject, label_all as label from lab
)
select subject, label,
  case when label is null then '-100' when label = -1 then '-1: Loss' when label = 0 then '0: Expected' else '1: Gain' end as label_text,
  count(*) as districts
from long group by subject, label
