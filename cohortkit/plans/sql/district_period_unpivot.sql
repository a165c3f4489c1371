-- Long rows (district, measure, period, value) of every per-period column.
select district_id, 'total_students' as measure, '1819' as period, total_students_1819::double as value from district_periods
union all
select district_id, 'free_lunch_pct' as measure, '1819' as period, free_lunch_pct_1819::double as value from district_periods
union all
select district_id, 'ada_pct' as measure, '1819' as period, ada_pct_1819::double as value from district_periods
union all
select district_id, 'white_students' as measure, '1819' as period, white_students_1819::double as value from district_periods
union all
select district_id, 'black_students' as measure, '1819' as period, black_students_1819::double as value from district_periods
union all
select district_id, 'hispanic_students' as measure, '1819' as period, hispanic_students_1819::double as value from district_periods
union all
select district_id, 'asian_students' as measure, '1819' as period, asian_students_1819::double as value from district_periods
union all
select district_id, 'avg_score_math_all_grade3' as measure, '1819' as period, avg_score_math_all_grade3_1819::double as value from district_periods
union all
select district_id, 'tested_pct_math_grade3' as measure, '1819' as period, tested_pct_math_grade3_1819::double as value from district_periods
union all
select district_id, 'avg_score_math_all_grade5' as measure, '1819' as period, avg_score_math_all_grade5_1819::double as value from district_periods
union all
select district_id, 'tested_pct_math_grade5' as measure, '1819' as period, tested_pct_math_grade5_1819::double as value from district_periods
union all
select district_id, 'avg_score_math_all_grade8' as measure, '1819' as period, avg_score_math_all_grade8_1819::double as value from district_periods
union all
select district_id, 'tested_pct_math_grade8' as measure, '1819' as period, tested_pct_math_grade8_1819::double as value from district_periods
union all
select district_id, 'avg_score_reading_all_grade3' as measure, '1819' as period, avg_score_reading_all_grade3_1819::double as value from district_periods
union all
select district_id, 'tested_pct_reading_grade3' as measure, '1819' as period, tested_pct_reading_grade3_1819::double as value from district_periods
union all
select district_id, 'avg_score_reading_all_grade5' as measure, '1819' as period, avg_score_reading_all_grade5_1819::double as value from district_periods
union all
select district_id, 'tested_pct_reading_grade5' as measure, '1819' as period, tested_pct_reading_grade5_1819::double as value from district_periods
union all
select district_id, 'avg_score_reading_all_grade8' as measure, '1819' as period, avg_score_reading_all_grade8_1819::double as value from district_periods
union all
select district_id, 'tested_pct_reading_grade8' as measure, '1819' as period, tested_pct_reading_grade8_1819::double as value from district_periods
union all
select district_id, 'total_students' as measure, '2021' as period, total_students_2021::double as value from district_periods
union all
select district_id, 'free_lunch_pct' as measure, '2021' as period, free_lunch_pct_2021::double as value from district_periods
union all
select district_id, 'ada_pct' as measure, '2021' as period, ada_pct_2021::double as value from district_periods
union all
select district_id, 'white_students' as measure, '2021' as period, white_students_2021::double as value from district_periods
union all
select district_id, 'black_students' as measure, '2021' as period, black_students_2021::double as value from district_periods
union all
select district_id, 'hispanic_students' as measure, '2021' as period, hispanic_students_2021::double as value from district_periods
union all
select district_id, 'asian_students' as measure, '2021' as period, asian_students_2021::double as value from district_periods
union all
select district_id, 'avg_score_math_all_grade3' as measure, '2021' as period, avg_score_math_all_grade3_2021::double as value from district_periods
union all
select district_id, 'tested_pct_math_grade3' as measure, '2021' as period, tested_pct_math_grade3_2021::double as value from district_periods
union all
select district_id, 'avg_score_math_all_grade5' as measure, '2021' as period, avg_score_math_all_grade5_2021::double as value from district_periods
union all
select district_id, 'tested_pct_math_grade5' as measure, '2021' as period, tested_pct_math_grade5_2021::double as value from district_periods
union all
select district_id, 'avg_score_math_all_grade8' as measure, '2021' as period, avg_score_math_all_grade8_2021::double as value from district_periods
union all
select district_id, 'tested_pct_math_grade8' as measure, '2021' as period, tested_pct_math_grade8_2021::double as value from district_periods
union all
select district_id, 'avg_score_reading_all_grade3' as measure, '2021' as period, avg_score_reading_all_grade3_2021::double as value from district_periods
union all
select district_id, 'tested_pct_reading_grade3' as measure, '2021' as period, tested_pct_reading_grade3_2021::double as value from district_periods
union all
select district_id, 'avg_score_reading_all_grade5' as measure, '2021' as period, avg_score_reading_all_grade5_2021::double as value from district_periods
union all
select district_id, 'tested_pct_reading_grade5' as measure, '2021' as period, tested_pct_reading_grade5_2021::double as value from district_periods
union all
select district_id, 'avg_score_reading_all_grade8' as measure, '2021' as period, avg_score_reading_all_grade8_2021::double as value from district_periods
union all
select district_id, 'tested_pct_reading_grade8' as measure, '2021' as period, tested_pct_reading_grade8_2021::double as value from district_periods
