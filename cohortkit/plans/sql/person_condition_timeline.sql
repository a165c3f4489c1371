-- Per person: first and last condition date, span in days, occurrences, distinct concepts and visits.
with d as (select distinct * from condition_events),
a as (
  select person_id, min(condition_start_date) as first_date,
    greatest(max(condition_start_date), coalesce(max(condition_end_date), max(condition_start_date))) as last_date,
    count(*) as occurrences, count(distinct condition_concept_id) as distinct_concepts,
    count(distinct visit_occurrence_id) as distinct_visits
  from d group by person_id
)
select person_id, first_date, last_date, date_diff('day', first_date, last_date)::int as span_days,
  occurrences, distinct_concepts, distinct_visits
from a
