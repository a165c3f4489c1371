-- Name, position, type, non-null count and row count of every column of person.
select 'person_id' as column_name, 1 as position, 'string' as data_type, count(person_id) as non_null, count(*) as rows from person
union all
select 'year_of_birth' as column_name, 2 as position, 'string' as data_type, count(year_of_birth) as non_null, count(*) as rows from person
union all
select 'month_of_birth' as column_name, 3 as position, 'int' as data_type, count(month_of_birth) as non_null, count(*) as rows from person
union all
select 'is_age_90_or_older' as column_name, 4 as position, 'string' as data_type, count(is_age_90_or_older) as non_null, count(*) as rows from person
union all
select 'gender_concept_name' as column_name, 5 as position, 'string' as data_type, count(gender_concept_name) as non_null, count(*) as rows from person
union all
select 'race_concept_name' as column_name, 6 as position, 'string' as data_type, count(race_concept_name) as non_null, count(*) as rows from person
union all
select 'ethnicity_concept_name' as column_name, 7 as position, 'string' as data_type, count(ethnicity_concept_name) as non_null, count(*) as rows from person
union all
select 'location_id' as column_name, 8 as position, 'bigint' as data_type, count(location_id) as non_null, count(*) as rows from person
union all
select 'care_site_id' as column_name, 9 as position, 'bigint' as data_type, count(care_site_id) as non_null, count(*) as rows from person
union all
select 'data_partner_id' as column_name, 10 as position, 'int' as data_type, count(data_partner_id) as non_null, count(*) as rows from person
union all
select 'cohort' as column_name, 11 as position, 'string' as data_type, count(cohort) as non_null, count(*) as rows from person
