-- Typed persons: whole-number birth year, boolean age-90 flag; rows with an unparseable birth year left out.
select person_id,
  case when regexp_matches(year_of_birth, '^-?\d+(\.0+)?$') then regexp_extract(year_of_birth, '^(-?\d+)', 1)::int end as birth_year,
  case when is_age_90_or_older = 'true' then true when is_age_90_or_older = 'false' then false end as age_90_or_older,
  gender_concept_name, race_concept_name, ethnicity_concept_name, data_partner_id, cohort
from person
where year_of_birth is null or regexp_matches(year_of_birth, '^-?\d+(\.0+)?$')
