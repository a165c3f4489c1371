-- Rows per (true, predicted) class pair over the district evaluation rows, zero cells included.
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
ev as (
  select district_id, label_math as label, label_reading as prediction, loss_pct_reading from lab
  where label_math is not null and label_reading is not null
),
classes as (select label as c from ev union select prediction from ev),
cnt as (select label, prediction, count(*) as n from ev group by all),
conf as (
  select a.c as label, b.c as prediction, coalesce(cnt.n, 0) as n
  from classes a, classes b left join cnt on cnt.label = a.c and cnt.prediction = b.c
)
select label::int as label, prediction::int as prediction, n::bigint as count from conf
