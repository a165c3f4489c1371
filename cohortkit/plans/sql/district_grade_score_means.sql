-- Mean score and tested share per subject, grade and period.
with long as (
  select 'math' as subject, 3 as grade, '1819' as period, avg_score_math_all_grade3_1819::double as score, tested_pct_math_grade3_1819::double as tested from district_periods
  union all
  select 'math' as subject, 5 as grade, '1819' as period, avg_score_math_all_grade5_1819::double as score, tested_pct_math_grade5_1819::double as tested from district_periods
  union all
  select 'math' as subject, 8 as grade, '1819' as period, avg_score_math_all_grade8_1819::double as score, tested_pct_math_grade8_1819::double as tested from district_periods
  union all
  select 'reading' as subject, 3 as grade, '1819' as period, avg_score_reading_all_grade3_1819::double as score, tested_pct_reading_grade3_1819::double as tested from district_periods
  union all
  select 'reading' as subject, 5 as grade, '1819' as period, avg_score_reading_all_grade5_1819::double as score, tested_pct_reading_grade5_1819::double as tested from district_periods
  union all
  select 'reading' as subject, 8 as grade, '1819' as period, avg_score_reading_all_grade8_1819::double as score, tested_pct_reading_grade8_1819::double as tested from district_periods
  union all
  select 'math' as subject, 3 as grade, '2021' as period, avg_score_math_all_grade3_2021::double as score, tested_pct_math_grade3_2021::double as tested from district_periods
  union all
  select 'math' as subject, 5 as grade, '2021' as period, avg_score_math_all_grade5_2021::double as score, tested_pct_math_grade5_2021::double as tested from district_periods
  union all
  select 'math' as subject, 8 as grade, '2021' as period, avg_score_math_all_grade8_2021::double as score, tested_pct_math_grade8_2021::double as tested from district_periods
  union all
  select 'reading' as subject, 3 as grade, '2021' as period, avg_score_reading_all_grade3_2021::double as score, tested_pct_reading_grade3_2021::double as tested from district_periods
  union all
  select 'reading' as subject, 5 as grade, '2021' as period, avg_score_reading_all_grade5_2021::double as score, tested_pct_reading_grade5_2021::double as tested from district_periods
  union all
  select 'reading' as subject, 8 as grade, '2021' as period, avg_score_reading_all_grade8_2021::double as score, tested_pct_reading_grade8_2021::double as tested from district_periods
)
select subject, grade::int as grade, period, avg(score) as mean_score, avg(tested) as mean_tested_pct, count(score) as districts
from long group by all
