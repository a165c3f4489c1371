-- Precision and recall per distinct score threshold, plus the final (null, 1, 0) point.
with occ as (select person_id, count(distinct condition_occurrence_id) as k from condition_events group by person_id),
ev as (
  select o.pasc_code_after_four_weeks as label, coalesce(o.pasc_code_prior_four_weeks, 0) as prediction,
    coalesce(occ.k, 0)::double as score
  from person_outcome o left join occ using (person_id)
),
c as (select score, count(*) filter (where label = 1) as pos, count(*) filter (where label <> 1) as neg from ev group by score),
t as (select sum(pos) as P from c),
cum as (
  select score,
    sum(pos) over (order by score desc rows between unbounded preceding and current row) as cp,
    sum(neg) over (order by score desc rows between unbounded preceding and current row) as cn
  from c
)
select score as threshold, cp / (cp + cn) as precision, cp / (select P from t) as recall from cum where (select P from t) > 0
union all
select null::double, 1.0::double, 0.0::double where (select P from t) > 0
