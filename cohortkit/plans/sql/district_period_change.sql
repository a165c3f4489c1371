-- Difference and relative change between the two periods per district and measure.
select district_id, 'total_students' as measure, total_students_1819::double as before, total_students_2021::double as after, total_students_2021::double - total_students_1819::double as difference, (total_students_2021::double - total_students_1819::double) / nullif(total_students_1819::double, 0) as relative_change from district_periods
union all
select district_id, 'free_lunch_pct' as measure, free_lunch_pct_1819::double as before, free_lunch_pct_2021::double as after, free_lunch_pct_2021::double - free_lunch_pct_1819::double as difference, (free_lunch_pct_2021::double - free_lunch_pct_1819::double) / nullif(free_lunch_pct_1819::double, 0) as relative_change from district_periods
union all
select district_id, 'ada_pct' as measure, ada_pct_1819::double as before, ada_pct_2021::double as after, ada_pct_2021::double - ada_pct_1819::double as difference, (ada_pct_2021::double - ada_pct_1819::double) / nullif(ada_pct_1819::double, 0) as relative_change from district_periods
union all
select district_id, 'white_students' as measure, white_students_1819::double as before, white_students_2021::double as after, white_students_2021::double - white_students_1819::double as difference, (white_students_2021::double - white_students_1819::double) / nullif(white_students_1819::double, 0) as relative_change from district_periods
union all
select district_id, 'black_students' as measure, black_students_1819::double as before, black_students_2021::double as after, black_students_2021::double - black_students_1819::double as difference, (black_students_2021::double - black_students_1819::double) / nullif(black_students_1819::double, 0) as relative_change from district_periods
union all
select district_id, 'hispanic_students' as measure, hispanic_students_1819::double as before, hispanic_students_2021::double as after, hispanic_students_2021::double - hispanic_students_1819::double as difference, (hispanic_students_2021::double - hispanic_students_1819::double) / nullif(hispanic_students_1819::double, 0) as relative_change from district_periods
union all
select district_id, 'asian_students' as measure, asian_students_1819::double as before, asian_students_2021::double as after, asian_students_2021::double - asian_students_1819::double as difference, (asian_students_2021::double - asian_students_1819::double) / nullif(asian_students_1819::double, 0) as relative_change from district_periods
union all
select district_id, 'avg_score_math_all_grade3' as measure, avg_score_math_all_grade3_1819::double as before, avg_score_math_all_grade3_2021::double as after, avg_score_math_all_grade3_2021::double - avg_score_math_all_grade3_1819::double as difference, (avg_score_math_all_grade3_2021::double - avg_score_math_all_grade3_1819::double) / nullif(avg_score_math_all_grade3_1819::double, 0) as relative_change from district_periods
union all
select district_id, 'tested_pct_math_grade3' as measure, tested_pct_math_grade3_1819::double as before, tested_pct_math_grade3_2021::double as after, tested_pct_math_grade3_2021::double - tested_pct_math_grade3_1819::double as difference, (tested_pct_math_grade3_2021::double - tested_pct_math_grade3_1819::double) / nullif(tested_pct_math_grade3_1819::double, 0) as relative_change from district_periods
union all
select district_id, 'avg_score_math_all_grade5' as measure, avg_score_math_all_grade5_1819::double as before, avg_score_math_all_grade5_2021::double as after, avg_score_math_all_grade5_2021::double - avg_score_math_all_grade5_1819::double as difference, (avg_score_math_all_grade5_2021::double - avg_score_math_all_grade5_1819::double) / nullif(avg_score_math_all_grade5_1819::double, 0) as relative_change from district_periods
union all
select district_id, 'tested_pct_math_grade5' as measure, tested_pct_math_grade5_1819::double as before, tested_pct_math_grade5_2021::double as after, tested_pct_math_grade5_2021::double - tested_pct_math_grade5_1819::double as difference, (tested_pct_math_grade5_2021::double - tested_pct_math_grade5_1819::double) / nullif(tested_pct_math_grade5_1819::double, 0) as relative_change from district_periods
union all
select district_id, 'avg_score_math_all_grade8' as measure, avg_score_math_all_grade8_1819::double as before, avg_score_math_all_grade8_2021::double as after, avg_score_math_all_grade8_2021::double - avg_score_math_all_grade8_1819::double as difference, (avg_score_math_all_grade8_2021::double - avg_score_math_all_grade8_1819::double) / nullif(avg_score_math_all_grade8_1819::double, 0) as relative_change from district_periods
union all
select district_id, 'tested_pct_math_grade8' as measure, tested_pct_math_grade8_1819::double as before, tested_pct_math_grade8_2021::double as after, tested_pct_math_grade8_2021::double - tested_pct_math_grade8_1819::double as difference, (tested_pct_math_grade8_2021::double - tested_pct_math_grade8_1819::double) / nullif(tested_pct_math_grade8_1819::double, 0) as relative_change from district_periods
union all
select district_id, 'avg_score_reading_all_grade3' as measure, avg_score_reading_all_grade3_1819::double as before, avg_score_reading_all_grade3_2021::double as after, avg_score_reading_all_grade3_2021::double - avg_score_reading_all_grade3_1819::double as difference, (avg_score_reading_all_grade3_2021::double - avg_score_reading_all_grade3_1819::double) / nullif(avg_score_reading_all_grade3_1819::double, 0) as relative_change from district_periods
union all
select district_id, 'tested_pct_reading_grade3' as measure, tested_pct_reading_grade3_1819::double as before, tested_pct_reading_grade3_2021::double as after, tested_pct_reading_grade3_2021::double - tested_pct_reading_grade3_1819::double as difference, (tested_pct_reading_grade3_2021::double - tested_pct_reading_grade3_1819::double) / nullif(tested_pct_reading_grade3_1819::double, 0) as relative_change from district_periods
union all
select district_id, 'avg_score_reading_all_grade5' as measure, avg_score_reading_all_grade5_1819::double as before, avg_score_reading_all_grade5_2021::double as after, avg_score_reading_all_grade5_2021::double - avg_score_reading_all_grade5_1819::double as difference, (avg_score_reading_all_grade5_2021::double - avg_score_reading_all_grade5_1819::double) / nullif(avg_score_reading_all_grade5_1819::double, 0) as relative_change from district_periods
union all
select district_id, 'tested_pct_reading_grade5' as measure, tested_pct_reading_grade5_1819::double as before, tested_pct_reading_grade5_2021::double as after, tested_pct_reading_grade5_2021::double - tested_pct_reading_grade5_1819::double as difference, (tested_pct_reading_grade5_2021::double - tested_pct_reading_grade5_1819::double) / nullif(tested_pct_reading_grade5_1819::double, 0) as relative_change from district_periods
union all
select district_id, 'avg_score_reading_all_grade8' as measure, avg_score_reading_all_grade8_1819::double as before, avg_score_reading_all_grade8_2021::double as after, avg_score_reading_all_grade8_2021::double - avg_score_reading_all_grade8_1819::double as difference, (avg_score_reading_all_grade8_2021::double - avg_score_reading_all_grade8_1819::double) / nullif(avg_score_reading_all_grade8_1819::double, 0) as relative_change from district_periods
union all
select district_id, 'tested_pct_reading_grade8' as measure, tested_pct_reading_grade8_1819::double as before, tested_pct_reading_grade8_2021::double as after, tested_pct_reading_grade8_2021::double - tested_pct_reading_grade8_1819::double as difference, (tested_pct_reading_grade8_2021::double - tested_pct_reading_grade8_1819::double) / nullif(tested_pct_reading_grade8_1819::double, 0) as relative_change from district_periods
