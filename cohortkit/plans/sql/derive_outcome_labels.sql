-- COVID index date and post-acute outcome codes derived from condition records.
with covid as (
  select person_id, min(condition_start_date) as covid_index
  from condition_events
  where condition_concept_id in (select concept_id from concept where domain_id = 'Condition' and concept_name = 'COVID-19')
  group by person_id),
post as (
  select person_id, condition_start_date as d
  from condition_events
  where condition_concept_id in (select concept_id from concept where domain_id = 'Condition' and concept_name = 'Post-acute COVID-19'))
select c.person_id, c.covid_index,
  coalesce(max((p.d - c.covid_index >= 28)::int), 0)::int as pasc_code_after_four_weeks,
  coalesce(max((p.d - c.covid_index < 28)::int), 0)::int as pasc_code_prior_four_weeks,
  min(case when p.d - c.covid_index >= 28 then p.d - c.covid_index end)::int as time_to_pasc
from covid c left join post p using (person_id)
group by c.person_id, c.covid_index
