-- Per patient and code: total duration in days, rows per encounter, rows with an encounter; distinct rows.
with r as (
  select PATIENT, ENCOUNTER, CODE, DESCRIPTION,
    date_diff('microsecond', (case when regexp_matches(START, '^\d{4}-\d{2}-\d{2}$') then try_strptime(START, '%Y-%m-%d') when regexp_matches(START, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$') then try_strptime(START, '%Y-%m-%dT%H:%M:%SZ') end), (case when regexp_matches(STOP, '^\d{4}-\d{2}-\d{2}$') then try_strptime(STOP, '%Y-%m-%d') when regexp_matches(STOP, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$') then try_strptime(STOP, '%Y-%m-%dT%H:%M:%SZ') end)) / 86400000000.0 as duration
  from record_conditions
),
m as (
  select PATIENT, CODE, DESCRIPTION,
    coalesce(sum(duration) over (partition by PATIENT, CODE), 0)::double as total_duration,
    case when ENCOUNTER is not null then count(*) over (partition by PATIENT, ENCOUNTER) end as codes_per_encounter,
    count(ENCOUNTER) over (partition by PATIENT, CODE) as encounters_per_code
  from r
)
select distinct PATIENT, CODE as CONDITION_CODE, DESCRIPTION as CONDITION_DESC, total_duration, codes_per_encounter, encounters_per_code
from m
