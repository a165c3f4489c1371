-- Train and test counts per label of the 80/20 hash split.
with s as (
  select pasc_code_after_four_weeks,
    ('0x' || substr(md5('42:' || person_id), 1, 8))::bigint % 100 < 80 as is_train
  from person_outcome
)
select pasc_code_after_four_weeks,
  count(*) filter (where is_train) as train_rows,
  count(*) filter (where not is_train) as test_rows,
  count(*) as total_rows
from s group by pasc_code_after_four_weeks
