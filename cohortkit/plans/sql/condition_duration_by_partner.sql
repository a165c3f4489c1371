-- Per data partner: occurrences, persons, mean and max duration, share loaded more than 30 days after the start.
with d as (select distinct * from condition_events)
select data_partner_id, count(*) as records, count(distinct person_id) as persons,
  avg(condition_duration)::double as mean_duration, max(condition_duration) as max_duration,
  (count(*) filter (where loaded_at > condition_start_date::timestamp + interval 30 day))::double / count(*) as late_share
from d group by data_partner_id
