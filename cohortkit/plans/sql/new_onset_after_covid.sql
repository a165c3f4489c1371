-- First onset of each condition set relative to the COVID index date, by outcome.
with sets as (select distinct set_name, concept_name from concept_set where domain_id = 'Condition'),
onset as (
  select e.person_id, s.set_name, min(e.condition_start_date) as d
  from condition_events e join sets s on e.condition_concept_name = s.concept_name
  group by 1, 2),
counts as (
  select s.set_name, o.pasc_code_after_four_weeks, count(*) as persons,
    count(*) filter (where n.d - o.covid_index < 0) as onset_before,
    count(*) filter (where n.d - o.covid_index between 0 and 27) as onset_acute,
    count(*) filter (where n.d - o.covid_index >= 28) as onset_after
  from (select distinct set_name from sets) s cross join person_outcome o
  left join onset n on n.set_name = s.set_name and n.person_id = o.person_id
  group by 1, 2)
select *, onset_after / nullif(persons - onset_before - onset_acute, 0)::double as later_share from counts
