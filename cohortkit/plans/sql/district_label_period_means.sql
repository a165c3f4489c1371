-- Per math label and period: mean district score, free-lunch and attendance shares.
with q as (
  select
  quantile_cont(loss_pct_math, 0.25) as q1_math, quantile_cont(loss_pct_math, 0.75) as q3_math,
  quantile_cont(loss_pct_reading, 0.25) as q1_reading, quantile_cont(loss_pct_reading, 0.75) as q3_reading,
  quantile_cont(loss_pct_all, 0.25) as q1_all, quantile_cont(loss_pct_all, 0.75) as q3_all
  from district_periods
),
lab as (
  select d.*,
  case when loss_pct_math is null then null when loss_pct_math < q1_math then -1 when loss_pct_math > q3_math then 1 else 0 end as label_math,
  case when loss_pct_reading is null then null when loss_pct_reading < q1_reading then -1 when loss_pct_reading > q3_reading then 1 else 0 end as label_reading,
  case when loss_pct_all is null then null when loss_pct_all < q1_all then -1 when loss_pct_all > q3_all then 1 else 0 end as label_all
  from district_periods d, q
),
long as (
  select label_math, '1819' as period, case when (avg_score_math_all_grade3_1819 is not null)::int + (avg_score_math_all_grade5_1819 is not null)::int + (avg_score_math_all_grade8_1819 is not null)::int + (avg_score_reading_all_grade3_1819 is not null)::int + (avg_score_reading_all_grade5_1819 is not null)::int + (avg_score_reading_all_grade8_1819 is not null)::int > 0 then (coalesce(avg_score_math_all_grade3_1819, 0) + coalesce(avg_score_math_all_grade5_1819, 0) + coalesce(avg_score_math_all_grade8_1819, 0) + coalesce(avg_score_reading_all_grade3_1819, 0) + coalesce(avg_score_reading_all_grade5_1819, 0) + coalesce(avg_score_reading_all_grade8_1819, 0)) / ((avg_score_math_all_grade3_1819 is not null)::int + (avg_score_math_all_grade5_1819 is not null)::int + (avg_score_math_all_grade8_1819 is not null)::int + (avg_score_reading_all_grade3_1819 is not null)::int + (avg_score_reading_all_grade5_1819 is not null)::int + (avg_score_reading_all_grade8_1819 is not null)::int) end as score, free_lunch_pct_1819::double as fl, ada_pct_1819::double as ada from lab
  union all
  select label_math, '2021' as period, case when (avg_score_math_all_grade3_2021 is not null)::int + (avg_score_math_all_grade5_2021 is not null)::int + (avg_score_math_all_grade8_2021 is not null)::int + (avg_score_reading_all_grade3_2021 is not null)::int + (avg_score_reading_all_grade5_2021 is not null)::int + (avg_score_reading_all_grade8_2021 is not null)::int > 0 then (coalesce(avg_score_math_all_grade3_2021, 0) + coalesce(avg_score_math_all_grade5_2021, 0) + coalesce(avg_score_math_all_grade8_2021, 0) + coalesce(avg_score_reading_all_grade3_2021, 0) + coalesce(avg_score_reading_all_grade5_2021, 0) + coalesce(avg_score_reading_all_grade8_2021, 0)) / ((avg_score_math_all_grade3_2021 is not null)::int + (avg_score_math_all_grade5_2021 is not null)::int + (avg_score_math_all_grade8_2021 is not null)::int + (avg_score_reading_all_grade3_2021 is not null)::int + (avg_score_reading_all_grade5_2021 is not null)::int + (avg_score_reading_all_grade8_2021 is not null)::int) end as score, free_lunch_pct_2021::double as fl, ada_pct_2021::double as ada from lab
)
select label_math, period, avg(score) as mean_score, avg(fl) as mean_free_lunch_pct, avg(ada) as mean_ada_pct
from long group by label_math, period
