-- Null count and null share of every column of person.
select 'person_id' as column_name, count(*) filter (where person_id is null) as null_rows, coalesce(count(*) filter (where person_id is null) / nullif(count(*), 0), 0)::double as null_share from person
union all
select 'year_of_birth' as column_name, count(*) filter (where year_of_birth is null) as null_rows, coalesce(count(*) filter (where year_of_birth is null) / nullif(count(*), 0), 0)::double as null_share from person
union all
select 'month_of_birth' as column_name, count(*) filter (where month_of_birth is null) as null_rows, coalesce(count(*) filter (where month_of_birth is null) / nullif(count(*), 0), 0)::double as null_share from person
union all
select 'is_age_90_or_older' as column_name, count(*) filter (where is_age_90_or_older is null) as null_rows, coalesce(count(*) filter (where is_age_90_or_older is null) / nullif(count(*), 0), 0)::double as null_share from person
union all
select 'gender_concept_name' as column_name, count(*) filter (where gender_concept_name is null) as null_rows, coalesce(count(*) filter (where gender_concept_name is null) / nullif(count(*), 0), 0)::double as null_share from person
union all
select 'race_concept_name' as column_name, count(*) filter (where race_concept_name is null) as null_rows, coalesce(count(*) filter (where race_concept_name is null) / nullif(count(*), 0), 0)::double as null_share from person
union all
select 'ethnicity_concept_name' as column_name, count(*) filter (where ethnicity_concept_name is null) as null_rows, coalesce(count(*) filter (where ethnicity_concept_name is null) / nullif(count(*), 0), 0)::double as null_share from person
union all
select 'location_id' as column_name, count(*) filter (where location_id is null) as null_rows, coalesce(count(*) filter (where location_id is null) / nullif(count(*), 0), 0)::double as null_share from person
union all
select 'care_site_id' as column_name, count(*) filter (where care_site_id is null) as null_rows, coalesce(count(*) filter (where care_site_id is null) / nullif(count(*), 0), 0)::double as null_share from person
union all
select 'data_partner_id' as column_name, count(*) filter (where data_partner_id is null) as null_rows, coalesce(count(*) filter (where data_partner_id is null) / nullif(count(*), 0), 0)::double as null_share from person
union all
select 'cohort' as column_name, count(*) filter (where cohort is null) as null_rows, coalesce(count(*) filter (where cohort is null) / nullif(count(*), 0), 0)::double as null_share from person
