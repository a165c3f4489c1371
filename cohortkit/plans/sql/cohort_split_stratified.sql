-- 80/20 hash split: train when the seeded md5 key mod 100 is below 80.
select person_id, pasc_code_after_four_weeks,
  case when ('0x' || substr(md5('42:' || person_id), 1, 8))::bigint % 100 < 80 then 'train' else 'test' end as split
from person_outcome
