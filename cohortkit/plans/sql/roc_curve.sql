-- ROC points per distinct score (descending) after a first point at +infinity, with the area.
with occ as (select person_id, count(distinct condition_occurrence_id) as k from condition_events group by person_id),
ev as (
  select o.pasc_code_after_four_weeks as label, coalesce(o.pasc_code_prior_four_weeks, 0) as prediction,
    coalesce(occ.k, 0)::double as score
  from person_outcome o left join occ using (person_id)
),
c as (select score, count(*) filter (where label = 1) as pos, count(*) filter (where label <> 1) as neg from ev group by score),
t as (select sum(pos) as P, sum(neg) as N from c),
cum as (
  select score, pos, neg,
    sum(pos) over (order by score desc rows between unbounded preceding and current row) as cp,
    sum(neg) over (order by score desc rows between unbounded preceding and current row) as cn,
    row_number() over (order by score desc) as rk
  from c
),
a as (select sum(pos * ((select N from t) - cn + neg * 0.5)) / ((select P from t) * (select N from t)) as auc from cum),
pts as (
  select 0 as rank, 'inf'::double as threshold, 0.0::double as fpr, 0.0::double as tpr
  union all
  select rk::int, score, cn / (select N from t), cp / (select P from t) from cum
)
select pts.rank, pts.threshold, pts.fpr, pts.tpr, a.auc from pts, a
where (select P from t) > 0 and (select N from t) > 0
