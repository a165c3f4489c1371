-- Per period and student measure: the sum over counties of the county mean.
with long as (
  select county_id, '1819' as period, 'total_students' as measure, total_students_1819::double as v from district_periods
  union all
  select county_id, '1819' as period, 'white_students' as measure, white_students_1819::double as v from district_periods
  union all
  select county_id, '1819' as period, 'black_students' as measure, black_students_1819::double as v from district_periods
  union all
  select county_id, '1819' as period, 'hispanic_students' as measure, hispanic_students_1819::double as v from district_periods
  union all
  select county_id, '1819' as period, 'asian_students' as measure, asian_students_1819::double as v from district_periods
  union all
  select county_id, '2021' as period, 'total_students' as measure, total_students_2021::double as v from district_periods
  union all
  select county_id, '2021' as period, 'white_students' as measure, white_students_2021::double as v from district_periods
  union all
  select county_id, '2021' as period, 'black_students' as measure, black_students_2021::double as v from district_periods
  union all
  select county_id, '2021' as period, 'hispanic_students' as measure, hispanic_students_2021::double as v from district_periods
  union all
  select county_id, '2021' as period, 'asian_students' as measure, asian_students_2021::double as v from district_periods
),
county as (select county_id, period, measure, avg(v) as cm from long group by all)
select period, measure, sum(cm)::double as sum_of_county_means from county group by period, measure
