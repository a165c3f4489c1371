-- Cumulative age flags and inverted category flags per record patient.
select Id as PATIENT,
  case when 2021 - try_cast(substr(BIRTHDATE, 1, 4) as int) <= 2 then 1 else 0 end as age_infant,
  case when 2021 - try_cast(substr(BIRTHDATE, 1, 4) as int) > 2 then 1 else 0 end as age_toddler,
  case when 2021 - try_cast(substr(BIRTHDATE, 1, 4) as int) > 4 then 1 else 0 end as age_adolescent,
  case when 2021 - try_cast(substr(BIRTHDATE, 1, 4) as int) > 14 then 1 else 0 end as age_young_adult,
  case when 2021 - try_cast(substr(BIRTHDATE, 1, 4) as int) > 30 then 1 else 0 end as age_adult,
  case when 2021 - try_cast(substr(BIRTHDATE, 1, 4) as int) > 50 then 1 else 0 end as age_older_adult,
  case when 2021 - try_cast(substr(BIRTHDATE, 1, 4) as int) > 90 then 1 else 0 end as age_elderly,
  case when RACE = 'white' then 0 else 1 end as race_white,
  case when RACE = 'native' then 0 else 1 end as race_native,
  case when RACE = 'asian' then 0 else 1 end as race_asian,
  case when RACE = 'black' then 0 else 1 end as race_black,
  case when RACE = 'other' then 0 else 1 end as race_other,
  case when GENDER = 'M' then 0 else 1 end as gender_m,
  case when GENDER = 'F' then 0 else 1 end as gender_f,
  case when ETHNICITY = 'nonhispanic' then 0 else 1 end as ethnicity_non,
  case when ETHNICITY = 'hispanic' then 0 else 1 end as ethnicity_his
from record_patients
