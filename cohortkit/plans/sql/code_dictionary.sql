-- Distinct code and description of condition records with row count and first parsed start.
select CODE, DESCRIPTION, count(*) as record_rows, min((case when regexp_matches(START, '^\d{4}-\d{2}-\d{2}$') then try_strptime(START, '%Y-%m-%d') when regexp_matches(START, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$') then try_strptime(START, '%Y-%m-%dT%H:%M:%SZ') end)) as first_start
from record_conditions group by CODE, DESCRIPTION
