-- Demographic flags, age at index and label of labelled training persons.
select person_id,
  case when (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) < 2 then 1 else 0 end as age_infant,
  case when (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) >= 2 and (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) < 4 then 1 else 0 end as age_toddler,
  case when (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) >= 4 and (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) < 14 then 1 else 0 end as age_adolescent,
  case when (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) >= 14 and (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) < 30 then 1 else 0 end as age_young_adult,
  case when (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) >= 30 and (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) < 50 then 1 else 0 end as age_adult,
  case when (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) >= 50 and (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) < 90 then 1 else 0 end as age_older_adult,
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
  (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) as age,
  o.pasc_code_after_four_weeks
from person p join person_outcome o using (person_id)
where p.cohort = 'train'
