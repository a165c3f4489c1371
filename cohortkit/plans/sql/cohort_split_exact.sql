-- Exact stratified split: the first floor(0.8 n) persons of each class in hash order go to train.
with ranked as (
  select person_id, pasc_code_after_four_weeks,
    row_number() over (partition by pasc_code_after_four_weeks
                       order by ('0x' || substr(md5('123:' || person_id), 1, 8))::bigint, person_id) - 1 as rk,
    count(*) over (partition by pasc_code_after_four_weeks) as n
  from person_outcome
)
select person_id, pasc_code_after_four_weeks,
  case when rk < floor(0.8 * n) then 'train' else 'test' end as split
from ranked
