-- Dense 0-based index of person ids by condition row count (desc), then id.
with c as (select person_id, count(*) as rows from condition_events group by person_id)
select person_id, rows, (row_number() over (order by rows desc, person_id) - 1)::bigint as index from c
