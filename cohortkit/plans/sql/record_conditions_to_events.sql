-- Condition records as condition events with vocabulary concepts.
with parsed as (
  select distinct *,
    case when regexp_full_match("START", '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}Z)?') then try_cast(left("START", 10) as date) end as a,
    case when regexp_full_match("STOP", '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}Z)?') then try_cast(left("STOP", 10) as date) end as b,
    trim("DESCRIPTION") as text
  from record_conditions),
named as (
  select *, lower(trim(case when text like '%)' and strpos(text, '(') > 0
    then left(text, length(text) - strpos(reverse(text), '(')) else text end)) as name
  from parsed where a is not null),
vocabulary as (
  select lower(trim(concept_name)) as name, min(concept_id) as concept_id, arg_min(concept_name, concept_id) as concept_name
  from concept where domain_id = 'Condition' group by 1)
select "PATIENT" as person_id, "ENCOUNTER" as visit_id, coalesce(v.concept_id, '0') as condition_concept_id,
  coalesce(v.concept_name, 'No matching concept') as condition_concept_name,
  a as condition_start_date, b as condition_end_date, (b - a)::int as condition_duration, "CODE" as source_code
from named left join vocabulary v using (name)
