-- Condition records with START and STOP parsed; rows whose START does not parse are left out.
select (case when regexp_matches(START, '^\d{4}-\d{2}-\d{2}$') then try_strptime(START, '%Y-%m-%d') when regexp_matches(START, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$') then try_strptime(START, '%Y-%m-%dT%H:%M:%SZ') end) as start_ts, (case when regexp_matches(STOP, '^\d{4}-\d{2}-\d{2}$') then try_strptime(STOP, '%Y-%m-%d') when regexp_matches(STOP, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$') then try_strptime(STOP, '%Y-%m-%dT%H:%M:%SZ') end) as stop_ts, PATIENT, ENCOUNTER, CODE, DESCRIPTION
from record_conditions
where (case when regexp_matches(START, '^\d{4}-\d{2}-\d{2}$') then try_strptime(START, '%Y-%m-%d') when regexp_matches(START, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$') then try_strptime(START, '%Y-%m-%dT%H:%M:%SZ') end) is not null
