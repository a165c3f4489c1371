-- count, mean, sample std, min, quartiles and max of every numeric district column.
with long as (
  select 'total_students_1819' as column_name, total_students_1819::double as v from district_periods
  union all
  select 'free_lunch_pct_1819' as column_name, free_lunch_pct_1819::double as v from district_periods
  union all
  select 'ada_pct_1819' as column_name, ada_pct_1819::double as v from district_periods
  union all
  select 'white_students_1819' as column_name, white_students_1819::double as v from district_periods
  union all
  select 'black_students_1819' as column_name, black_students_1819::double as v from district_periods
  union all
  select 'hispanic_students_1819' as column_name, hispanic_students_1819::double as v from district_periods
  union all
  select 'asian_students_1819' as column_name, asian_students_1819::double as v from district_periods
  union all
  select 'avg_score_math_all_grade3_1819' as column_name, avg_score_math_all_grade3_1819::double as v from district_periods
  union all
  select 'tested_pct_math_grade3_1819' as column_name, tested_pct_math_grade3_1819::double as v from district_periods
  union all
  select 'avg_score_math_all_grade5_1819' as column_name, avg_score_math_all_grade5_1819::double as v from district_periods
  union all
  select 'tested_pct_math_grade5_1819' as column_name, tested_pct_math_grade5_1819::double as v from district_periods
  union all
  select 'avg_score_math_all_grade8_1819' as column_name, avg_score_math_all_grade8_1819::double as v from district_periods
  union all
  select 'tested_pct_math_grade8_1819' as column_name, tested_pct_math_grade8_1819::double as v from district_periods
  union all
  select 'avg_score_reading_all_grade3_1819' as column_name, avg_score_reading_all_grade3_1819::double as v from district_periods
  union all
  select 'tested_pct_reading_grade3_1819' as column_name, tested_pct_reading_grade3_1819::double as v from district_periods
  union all
  select 'avg_score_reading_all_grade5_1819' as column_name, avg_score_reading_all_grade5_1819::double as v from district_periods
  union all
  select 'tested_pct_reading_grade5_1819' as column_name, tested_pct_reading_grade5_1819::double as v from district_periods
  union all
  select 'avg_score_reading_all_grade8_1819' as column_name, avg_score_reading_all_grade8_1819::double as v from district_periods
  union all
  select 'tested_pct_reading_grade8_1819' as column_name, tested_pct_reading_grade8_1819::double as v from district_periods
  union all
  select 'total_students_2021' as column_name, total_students_2021::double as v from district_periods
  union all
  select 'free_lunch_pct_2021' as column_name, free_lunch_pct_2021::double as v from district_periods
  union all
  select 'ada_pct_2021' as column_name, ada_pct_2021::double as v from district_periods
  union all
  select 'white_students_2021' as column_name, white_students_2021::double as v from district_periods
  union all
  select 'black_students_2021' as column_name, black_students_2021::double as v from district_periods
  union all
  select 'hispanic_students_2021' as column_name, hispanic_students_2021::double as v from district_periods
  union all
  select 'asian_students_2021' as column_name, asian_students_2021::double as v from district_periods
  union all
  select 'avg_score_math_all_grade3_2021' as column_name, avg_score_math_all_grade3_2021::double as v from district_periods
  union all
  select 'tested_pct_math_grade3_2021' as column_name, tested_pct_math_grade3_2021::double as v from district_periods
  union all
  select 'avg_score_math_all_grade5_2021' as column_name, avg_score_math_all_grade5_2021::double as v from district_periods
  union all
  select 'tested_pct_math_grade5_2021' as column_name, tested_pct_math_grade5_2021::double as v from district_periods
  union all
  select 'avg_score_math_all_grade8_2021' as column_name, avg_score_math_all_grade8_2021::double as v from district_periods
  union all
  select 'tested_pct_math_grade8_2021' as column_name, tested_pct_math_grade8_2021::double as v from district_periods
  union all
  select 'avg_score_reading_all_grade3_2021' as column_name, avg_score_reading_all_grade3_2021::double as v from district_periods
  union all
  select 'tested_pct_reading_grade3_2021' as column_name, tested_pct_reading_grade3_2021::double as v from district_periods
  union all
  select 'avg_score_reading_all_grade5_2021' as column_name, avg_score_reading_all_grade5_2021::double as v from district_periods
  union all
  select 'tested_pct_reading_grade5_2021' as column_name, tested_pct_reading_grade5_2021::double as v from district_periods
  union all
  select 'avg_score_reading_all_grade8_2021' as column_name, avg_score_reading_all_grade8_2021::double as v from district_periods
  union all
  select 'tested_pct_reading_grade8_2021' as column_name, tested_pct_reading_grade8_2021::double as v from district_periods
  union all
  select 'loss_pct_math' as column_name, loss_pct_math::double as v from district_periods
  union all
  select 'loss_pct_reading' as column_name, loss_pct_reading::double as v from district_periods
  union all
  select 'loss_pct_all' as column_name, loss_pct_all::double as v from district_periods
  union all
  select 'on_campus_pct_2020_10' as column_name, on_campus_pct_2020_10::double as v from district_periods
  union all
  select 'unemployed_rate_19' as column_name, unemployed_rate_19::double as v from district_periods
  union all
  select 'unemployed_rate_21' as column_name, unemployed_rate_21::double as v from district_periods
  union all
  select 'total_pop_10' as column_name, total_pop_10::double as v from district_periods
  union all
  select 'households_10' as column_name, households_10::double as v from district_periods
  union all
  select 'grant_amount' as column_name, grant_amount::double as v from district_periods
),
vals as (select * from long where v is not null and not isnan(v)),
names as (select distinct column_name from long)
select n.column_name, count(v.v) as n, avg(v.v) as mean, stddev_samp(v.v) as std, min(v.v) as min,
  quantile_cont(v.v, 0.25) as p25, quantile_cont(v.v, 0.5) as p50, quantile_cont(v.v, 0.75) as p75, max(v.v) as max
from names n left join vals v using (column_name) group by n.column_name
