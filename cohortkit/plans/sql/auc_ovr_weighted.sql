-- One-vs-rest ROC area per class (tie-averaged rank form) and its support-weighted average.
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
m as (select quantile_cont(loss_pct_reading, 0.5) as med from ev),
sc as (
  select -1 as class, label = -1 as pos, -loss_pct_reading as s from ev
  union all select 0, label = 0, -abs(loss_pct_reading - (select med from m)) from ev
  union all select 1, label = 1, loss_pct_reading from ev
),
rk as (select class, pos, rank() over (partition by class order by s) + (count(*) over (partition by class, s) - 1) / 2.0 as r from sc),
per as (
  select class, count(*) filter (where pos) as P, count(*) filter (where not pos) as N,
    sum(r) filter (where pos) as rsum
  from rk group by class
),
a as (
  select class::int as class, P::bigint as support, (rsum - P * (P + 1) / 2.0) / (P * N) as auc from per where P > 0 and N > 0
)
select * from a
union all
select null, sum(support)::bigint, sum(auc * support) / sum(support) from a having count(*) > 0
