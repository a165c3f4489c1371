-- Condition codes numbered by their training records, most frequent first; records per person and numbered code.
with records as (
  select e.person_id, p.cohort, e.condition_concept_id, count(distinct e.condition_occurrence_id) as records
  from condition_events e join person p on p.person_id = e.person_id
  where p.cohort in ('train', 'test')
  group by all),
numbers as (
  select condition_concept_id,
         (row_number() over (order by sum(records) desc, condition_concept_id) - 1)::int as code_index
  from records where cohort = 'train' group by condition_concept_id)
select person_id, cohort, condition_concept_id, code_index, records from records join numbers using (condition_concept_id)
