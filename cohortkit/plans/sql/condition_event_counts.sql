-- Per person and exact condition name: records with an occurrence count, visit-linked records, distinct visits.
select person_id, condition_concept_name,
  count(condition_occurrence_count) as event_rows,
  count(visit_occurrence_id) as visit_rows,
  count(distinct visit_occurrence_id) as distinct_visits
from (select distinct * from condition_events)
where condition_concept_name is not null
group by person_id, condition_concept_name
