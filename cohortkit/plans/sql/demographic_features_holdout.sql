-- Demographic flags and age at 2021 of the hold-out cohort.
select person_id,
  case when (2021 - (case when is_age_90_or_older = 'true' then 1932 else case when regexp_matches(year_of_birth, '^-?\d+(\.0+)?$') then regexp_extract(year_of_birth, '^(-?\d+)', 1)::int end end))::int < 2 then 1 else 0 end as age_infant,
  case when (2021 - (case when is_age_90_or_older = 'true' then 1932 else case when regexp_matches(year_of_birth, '^-?\d+(\.0+)?$') then regexp_extract(year_of_birth, '^(-?\d+)', 1)::int end end))::int >= 2 and (2021 - (case when is_age_90_or_older = 'true' then 1932 else case when regexp_matches(year_of_birth, '^-?\d+(\.0+)?$') then regexp_extract(year_of_birth, '^(-?\d+)', 1)::int end end))::int < 4 then 1 else 0 end as age_toddler,
  case when (2021 - (case when is_age_90_or_older = 'true' then 1932 else case when regexp_matches(year_of_birth, '^-?\d+(\.0+)?$') then regexp_extract(year_of_birth, '^(-?\d+)', 1)::int end end))::int >= 4 and (2021 - (case when is_age_90_or_older = 'true' then 1932 else case when regexp_matches(year_of_birth, '^-?\d+(\.0+)?$') then regexp_extract(year_of_birth, '^(-?\d+)', 1)::int end end))::int < 14 then 1 else 0 end as age_adolescent,
  case when (2021 - (case when is_age_90_or_older = 'true' then 1932 else case when regexp_matches(year_of_birth, '^-?\d+(\.0+)?$') then regexp_extract(year_of_birth, '^(-?\d+)', 1)::int end end))::int >= 14 and (2021 - (case when is_age_90_or_older = 'true' then 1932 else case when regexp_matches(year_of_birth, '^-?\d+(\.0+)?$') then regexp_extract(year_of_birth, '^(-?\d+)', 1)::int end end))::int < 30 then 1 else 0 end as age_young_adult,
  case when (2021 - (case when is_age_90_or_older = 'true' then 1932 else case when regexp_matches(year_of_birth, '^-?\d+(\.0+)?$') then regexp_extract(year_of_birth, '^(-?\d+)', 1)::int end end))::int >= 30 and (2021 - (case when is_age_90_or_older = 'true' then 1932 else case when regexp_matches(year_of_birth, '^-?\d+(\.0+)?$') then regexp_extract(year_of_birth, '^(-?\d+)', 1)::int end end))::int < 50 then 1 else 0 end as age_adult,
  case when (2021 - (case when is_age_90_or_older = 'true' then 1932 else case when regexp_matches(year_of_birth, '^-?\d+(\.0+)?$') then regexp_extract(year_of_birth, '^(-?\d+)', 1)::int end end))::int >= 50 and (2021 - (case when is_age_90_or_older = 'true' then 1932 else case when regexp_matches(year_of_birth, '^-?\d+(\.0+)?$') then regexp_extract(year_of_birth, '^(-?\d+)', 1)::int end end))::int < 90 then 1 else 0 end as age_older_adult,
  case when is_age_90_or_older = 'true' then 1 else 0 end as age_elderly,
  case when gender_concept_name = 'FEMALE' then 1 else 0 end as gender_fem,
  case when gender_concept_name = 'MALE' then 1 else 0 end as gender_mal,
  case when gender_concept_name in ('FEMALE', 'MALE') then 0 else 1 end as gender_unk,
  case when race_concept_name = 'None' then 1 else 0 end as race_none,
  case when race_concept_name = 'Multiple race' then 1 else 0 end as race_mult,
  case when race_concept_name = 'Unknown' then 1 else 0 end as race_unk,
  case when race_concept_name = 'White' then 1 else 0 end as race_whi,
  case when race_concept_name = 'Hispanic' then 1 else 0 end as race_his,
  case when race_concept_name = 'Asian' then 1 else 0 end as race_asi,
  case when race_concept_name = 'Black or African American' then 1 else 0 end as race_bla,
  case when race_concept_name = 'Native Hawaiian or Other Pacific Islander' then 1 else 0 end as race_nat,
  case when race_concept_name = 'American Indian or Alaska Native' then 1 else 0 end as race_ind,
  case when ethnicity_concept_name in ('Unknown', 'No matching concept') then 1 else 0 end as ethnicity_unk,
  case when ethnicity_concept_name = 'Hispanic or Latino' then 1 else 0 end as ethnicity_his,
  case when ethnicity_concept_name = 'Not Hispanic or Latino' then 1 else 0 end as ethnicity_not_his,
  (2021 - (case when is_age_90_or_older = 'true' then 1932 else case when regexp_matches(year_of_birth, '^-?\d+(\.0+)?$') then regexp_extract(year_of_birth, '^(-?\d+)', 1)::int end end))::int as age
from person where cohort = 'test'
