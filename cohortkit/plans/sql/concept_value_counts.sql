-- Occurrences and distinct persons per condition name, ranked by occurrences then name.
with d as (select distinct * from condition_events),
c as (
  select condition_concept_name, count(*) as records, count(distinct person_id) as persons
  from d group by condition_concept_name
)
select condition_concept_name, records, persons,
  (row_number() over (order by records desc, condition_concept_name asc nulls last))::int as rank
from c
