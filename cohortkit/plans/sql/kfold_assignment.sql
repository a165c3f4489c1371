-- Fold = seeded md5 key mod 5.
select person_id, pasc_code_after_four_weeks,
  (('0x' || substr(md5('42:' || person_id), 1, 8))::bigint % 5)::int as fold
from person_outcome
