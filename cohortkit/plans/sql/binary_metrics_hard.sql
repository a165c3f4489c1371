-- Accuracy, weighted P/R/F1 and hard-label ROC and PR areas of the person evaluation rows.
with occ as (select person_id, count(distinct condition_occurrence_id) as k from condition_events group by person_id),
ev as (
  select o.pasc_code_after_four_weeks as label, coalesce(o.pasc_code_prior_four_weeks, 0) as prediction,
    coalesce(occ.k, 0)::double as score
  from person_outcome o left join occ using (person_id)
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
pcf as (select *, case when p + r > 0 then 2 * p * r / (p + r) else 0 end as f from pc),
b as (
  select sum(n) filter (where label = 1 and prediction = 1)::double as tp,
    coalesce(sum(n) filter (where label <> 1 and prediction = 1), 0)::double as fp,
    sum(n) filter (where label = 1)::double as p, sum(n) filter (where label <> 1)::double as nn
  from conf
),
x as (
  select coalesce(tp, 0) / nullif(p, 0) as tpr, fp / nullif(nn, 0) as fpr,
    case when coalesce(tp, 0) + fp > 0 then coalesce(tp, 0) / (coalesce(tp, 0) + fp) else 0 end as prec,
    p / (p + nn) as pi
  from b
)
select 'accuracy' as metric, (select sum(correct)::double / sum(true_n) from pcf) as value
union all select 'weighted_precision', (select sum(p * true_n) / sum(true_n) from pcf)
union all select 'weighted_recall', (select sum(r * true_n) / sum(true_n) from pcf)
union all select 'weighted_f1', (select sum(f * true_n) / sum(true_n) from pcf)
union all select 'auc_roc_hard', (1 + tpr - fpr) / 2 from x
union all select 'auc_pr_hard', tpr * prec + (1 - tpr) * (prec + pi) / 2 from x
