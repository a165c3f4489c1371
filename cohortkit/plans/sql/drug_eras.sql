-- Treatment periods: exposures at most 30 days apart, judged day by day.
with exposures as (
  select distinct x.drug_exposure_id, x.person_id, s.set_name, x.drug_exposure_start_date as a,
    greatest(x.drug_exposure_start_date, coalesce(x.drug_exposure_end_date, x.drug_exposure_start_date)) as b
  from drug_exposure x join concept_set s on s.domain_id = 'Drug' and s.concept_name = x.drug_concept_name),
covered as (
  select distinct person_id, set_name, unnest(generate_series(a, b, interval 1 day))::date as day from exposures),
steps as (
  select *, day - lag(day) over (partition by person_id, set_name order by day) as step from covered),
numbered as (
  select *, sum(case when step > 30 or step is null then 1 else 0 end)
    over (partition by person_id, set_name order by day) as era from steps),
eras as (
  select person_id, set_name, min(day) as era_start, max(day) as era_end, count(*) as days
  from numbered group by person_id, set_name, era)
select e.person_id, e.set_name, e.era_start, e.era_end, count(*) as exposures,
  (e.era_end - e.era_start + 1 - e.days)::int as gap_days
from eras e join exposures x on x.person_id = e.person_id and x.set_name = e.set_name and x.a between e.era_start and e.era_end
group by e.person_id, e.set_name, e.era_start, e.era_end, e.days
