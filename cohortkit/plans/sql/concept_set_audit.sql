-- What every condition and drug set entry finds in the vocabulary, other sets and the records.
with entries as (select distinct domain_id, set_name, concept_name from concept_set where domain_id in ('Condition', 'Drug')),
records as (
  select 'Condition' as domain_id, condition_occurrence_id as id, condition_concept_name as name from condition_events
  union select 'Drug', drug_exposure_id, drug_concept_name from drug_exposure)
select e.domain_id, e.set_name, e.concept_name,
  exists (select 1 from concept c where c.domain_id = e.domain_id and c.concept_name = e.concept_name) as in_vocabulary,
  (select count(distinct o.set_name) from entries o where o.domain_id = e.domain_id and o.concept_name = e.concept_name
    and o.set_name <> e.set_name)::int as other_sets,
  count(distinct r.id) filter (where r.name = e.concept_name) as records,
  count(distinct r.id) filter (where r.name <> e.concept_name) as missed_records
from entries e left join records r on r.domain_id = e.domain_id and lower(trim(r.name)) = lower(trim(e.concept_name))
group by e.domain_id, e.set_name, e.concept_name
