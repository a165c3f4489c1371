-- Per-class precision, recall, F1 and support with macro and weighted averages.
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
),
st as (
  select c.c as class,
    (select coalesce(sum(n), 0) from conf where label = c.c) as true_n,
    (select coalesce(sum(n), 0) from conf where prediction = c.c) as pred_n,
    (select coalesce(sum(n), 0) from conf where label = c.c and prediction = c.c) as correct
  from classes c
),
pc as (
  select class, true_n, pred_n, correct,
    case when pred_n > 0 then correct / pred_n else 0 end as p,
    case when true_n > 0 then correct / true_n else 0 end as r
  from st
),
pcf as (select *, case when p + r > 0 then 2 * p * r / (p + r) else 0 end as f from pc)
select class::varchar as row_name, p as precision, r as recall, f as f1, true_n::bigint as support from pcf
union all
select 'macro avg', avg(p), avg(r), avg(f), sum(true_n)::bigint from pcf
union all
select 'weighted avg', sum(p * true_n) / sum(true_n), sum(r * true_n) / sum(true_n), sum(f * true_n) / sum(true_n),
  sum(true_n)::bigint from pcf
