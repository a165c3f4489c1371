-- Per person: the earliest condition (smallest occurrence id on that day) and the occurrences on that day.
with d as (select distinct * from condition_events),
r as (
  select *, row_number() over (partition by person_id order by condition_start_date, condition_occurrence_id) as rn,
    count(*) over (partition by person_id, condition_start_date) as on_day
  from d
)
select person_id, condition_start_date as first_start_date, condition_occurrence_id, condition_concept_id,
  condition_concept_name, condition_duration, on_day as rows_on_first_day
from r where rn = 1
