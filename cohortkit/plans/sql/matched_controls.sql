-- Every case with its three closest controls of the same age group and gender.
with persons as (
  select p.person_id, o.covid_index, o.pasc_code_after_four_weeks as outcome,
    coalesce(p.is_age_90_or_older = 'true', false) as elderly,
    case when p.gender_concept_name in ('FEMALE', 'MALE') then p.gender_concept_name else 'unknown' end as gender,
    case when a.age < 2 then 1 when a.age < 4 then 2 when a.age < 14 then 3 when a.age < 30 then 4
      when a.age < 50 then 5 when a.age < 90 then 6 else 0 end as band
  from person p join person_outcome o using (person_id)
  cross join lateral (select try_cast(regexp_extract(o.age_at_index, '^(-?\d+)(\.0+)?$', 1) as int) as age) a
  where p.cohort = 'train'),
pairs as (
  select c.person_id as case_id, k.person_id as control_id, abs(c.covid_index - k.covid_index)::int as days_apart
  from persons c join persons k using (elderly, gender, band)
  where c.outcome = 1 and k.outcome = 0),
ranked as (
  select case_id, row_number() over (partition by case_id order by days_apart, control_id)::int as rank, control_id, days_apart
  from pairs)
select * from ranked where rank <= 3
