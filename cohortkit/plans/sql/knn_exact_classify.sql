-- Majority label of the 3 nearest training districts (standardised features, ties by smaller id, then smaller label).
with q as (select quantile_cont(loss_pct_math, 0.25) as q1, quantile_cont(loss_pct_math, 0.75) as q3 from district_periods),
lab as (
  select d.*, case when loss_pct_math is null then null when loss_pct_math < q1 then -1 when loss_pct_math > q3 then 1 else 0 end as label_math
  from district_periods d, q
),
m as (
  select *, case when ('0x' || substr(md5('42:' || district_id::varchar), 1, 8))::bigint % 100 < 80 then 'train' else 'test' end as split
  from lab where label_math is not null
),
mom as (select avg(total_students_1819::double) as m_0, stddev_pop(total_students_1819::double) as s_0, avg(free_lunch_pct_1819::double) as m_1, stddev_pop(free_lunch_pct_1819::double) as s_1, avg(ada_pct_1819::double) as m_2, stddev_pop(ada_pct_1819::double) as s_2, avg(white_students_1819::double) as m_3, stddev_pop(white_students_1819::double) as s_3, avg(black_students_1819::double) as m_4, stddev_pop(black_students_1819::double) as s_4, avg(hispanic_students_1819::double) as m_5, stddev_pop(hispanic_students_1819::double) as s_5, avg(asian_students_1819::double) as m_6, stddev_pop(asian_students_1819::double) as s_6, avg(avg_score_math_all_grade3_1819::double) as m_7, stddev_pop(avg_score_math_all_grade3_1819::double) as s_7, avg(tested_pct_math_grade3_1819::double) as m_8, stddev_pop(tested_pct_math_grade3_1819::double) as s_8, avg(avg_score_math_all_grade5_1819::double) as m_9, stddev_pop(avg_score_math_all_grade5_1819::double) as s_9, avg(tested_pct_math_grade5_1819::double) as m_10, stddev_pop(tested_pct_math_grade5_1819::double) as s_10, avg(avg_score_math_all_grade8_1819::double) as m_11, stddev_pop(avg_score_math_all_grade8_1819::double) as s_11, avg(tested_pct_math_grade8_1819::double) as m_12, stddev_pop(tested_pct_math_grade8_1819::double) as s_12, avg(avg_score_reading_all_grade3_1819::double) as m_13, stddev_pop(avg_score_reading_all_grade3_1819::double) as s_13, avg(tested_pct_reading_grade3_1819::double) as m_14, stddev_pop(tested_pct_reading_grade3_1819::double) as s_14, avg(avg_score_reading_all_grade5_1819::double) as m_15, stddev_pop(avg_score_reading_all_grade5_1819::double) as s_15, avg(tested_pct_reading_grade5_1819::double) as m_16, stddev_pop(tested_pct_reading_grade5_1819::double) as s_16, avg(avg_score_reading_all_grade8_1819::double) as m_17, stddev_pop(avg_score_reading_all_grade8_1819::double) as s_17, avg(tested_pct_reading_grade8_1819::double) as m_18, stddev_pop(tested_pct_reading_grade8_1819::double) as s_18, avg(total_students_2021::double) as m_19, stddev_pop(total_students_2021::double) as s_19, avg(free_lunch_pct_2021::double) as m_20, stddev_pop(free_lunch_pct_2021::double) as s_20, avg(ada_pct_2021::double) as m_21, stddev_pop(ada_pct_2021::double) as s_21, avg(white_students_2021::double) as m_22, stddev_pop(white_students_2021::double) as s_22, avg(black_students_2021::double) as m_23, stddev_pop(black_students_2021::double) as s_23, avg(hispanic_students_2021::double) as m_24, stddev_pop(hispanic_students_2021::double) as s_24, avg(asian_students_2021::double) as m_25, stddev_pop(asian_students_2021::double) as s_25, avg(avg_score_math_all_grade3_2021::double) as m_26, stddev_pop(avg_score_math_all_grade3_2021::double) as s_26, avg(tested_pct_math_grade3_2021::double) as m_27, stddev_pop(tested_pct_math_grade3_2021::double) as s_27, avg(avg_score_math_all_grade5_2021::double) as m_28, stddev_pop(avg_score_math_all_grade5_2021::double) as s_28, avg(tested_pct_math_grade5_2021::double) as m_29, stddev_pop(tested_pct_math_grade5_2021::double) as s_29, avg(avg_score_math_all_grade8_2021::double) as m_30, stddev_pop(avg_score_math_all_grade8_2021::double) as s_30, avg(tested_pct_math_grade8_2021::double) as m_31, stddev_pop(tested_pct_math_grade8_2021::double) as s_31, avg(avg_score_reading_all_grade3_2021::double) as m_32, stddev_pop(avg_score_reading_all_grade3_2021::double) as s_32, avg(tested_pct_reading_grade3_2021::double) as m_33, stddev_pop(tested_pct_reading_grade3_2021::double) as s_33, avg(avg_score_reading_all_grade5_2021::double) as m_34, stddev_pop(avg_score_reading_all_grade5_2021::double) as s_34, avg(tested_pct_reading_grade5_2021::double) as m_35, stddev_pop(tested_pct_reading_grade5_2021::double) as s_35, avg(avg_score_reading_all_grade8_2021::double) as m_36, stddev_pop(avg_score_reading_all_grade8_2021::double) as s_36, avg(tested_pct_reading_grade8_2021::double) as m_37, stddev_pop(tested_pct_reading_grade8_2021::double) as s_37, avg(on_campus_pct_2020_10::double) as m_38, stddev_pop(on_campus_pct_2020_10::double) as s_38, avg(unemployed_rate_19::double) as m_39, stddev_pop(unemployed_rate_19::double) as s_39, avg(unemployed_rate_21::double) as m_40, stddev_pop(unemployed_rate_21::double) as s_40, avg(total_pop_10::double) as m_41, stddev_pop(total_pop_10::double) as s_41, avg(households_10::double) as m_42, stddev_pop(households_10::double) as s_42 from m where split = 'train'),
zt as (select district_id, label_math, split, coalesce(case when s_0 is null or s_0 = 0 then (case when total_students_1819 is not null then 0.0 end) else (total_students_1819 - m_0) / s_0 end, 0.0) as z_0, coalesce(case when s_1 is null or s_1 = 0 then (case when free_lunch_pct_1819 is not null then 0.0 end) else (free_lunch_pct_1819 - m_1) / s_1 end, 0.0) as z_1, coalesce(case when s_2 is null or s_2 = 0 then (case when ada_pct_1819 is not null then 0.0 end) else (ada_pct_1819 - m_2) / s_2 end, 0.0) as z_2, coalesce(case when s_3 is null or s_3 = 0 then (case when white_students_1819 is not null then 0.0 end) else (white_students_1819 - m_3) / s_3 end, 0.0) as z_3, coalesce(case when s_4 is null or s_4 = 0 then (case when black_students_1819 is not null then 0.0 end) else (black_students_1819 - m_4) / s_4 end, 0.0) as z_4, coalesce(case when s_5 is null or s_5 = 0 then (case when hispanic_students_1819 is not null then 0.0 end) else (hispanic_students_1819 - m_5) / s_5 end, 0.0) as z_5, coalesce(case when s_6 is null or s_6 = 0 then (case when asian_students_1819 is not null then 0.0 end) else (asian_students_1819 - m_6) / s_6 end, 0.0) as z_6, coalesce(case when s_7 is null or s_7 = 0 then (case when avg_score_math_all_grade3_1819 is not null then 0.0 end) else (avg_score_math_all_grade3_1819 - m_7) / s_7 end, 0.0) as z_7, coalesce(case when s_8 is null or s_8 = 0 then (case when tested_pct_math_grade3_1819 is not null then 0.0 end) else (tested_pct_math_grade3_1819 - m_8) / s_8 end, 0.0) as z_8, coalesce(case when s_9 is null or s_9 = 0 then (case when avg_score_math_all_grade5_1819 is not null then 0.0 end) else (avg_score_math_all_grade5_1819 - m_9) / s_9 end, 0.0) as z_9, coalesce(case when s_10 is null or s_10 = 0 then (case when tested_pct_math_grade5_1819 is not null then 0.0 end) else (tested_pct_math_grade5_1819 - m_10) / s_10 end, 0.0) as z_10, coalesce(case when s_11 is null or s_11 = 0 then (case when avg_score_math_all_grade8_1819 is not null then 0.0 end) else (avg_score_math_all_grade8_1819 - m_11) / s_11 end, 0.0) as z_11, coalesce(case when s_12 is null or s_12 = 0 then (case when tested_pct_math_grade8_1819 is not null then 0.0 end) else (tested_pct_math_grade8_1819 - m_12) / s_12 end, 0.0) as z_12, coalesce(case when s_13 is null or s_13 = 0 then (case when avg_score_reading_all_grade3_1819 is not null then 0.0 end) else (avg_score_reading_all_grade3_1819 - m_13) / s_13 end, 0.0) as z_13, coalesce(case when s_14 is null or s_14 = 0 then (case when tested_pct_reading_grade3_1819 is not null then 0.0 end) else (tested_pct_reading_grade3_1819 - m_14) / s_14 end, 0.0) as z_14, coalesce(case when s_15 is null or s_15 = 0 then (case when avg_score_reading_all_grade5_1819 is not null then 0.0 end) else (avg_score_reading_all_grade5_1819 - m_15) / s_15 end, 0.0) as z_15, coalesce(case when s_16 is null or s_16 = 0 then (case when tested_pct_reading_grade5_1819 is not null then 0.0 end) else (tested_pct_reading_grade5_1819 - m_16) / s_16 end, 0.0) as z_16, coalesce(case when s_17 is null or s_17 = 0 then (case when avg_score_reading_all_grade8_1819 is not null then 0.0 end) else (avg_score_reading_all_grade8_1819 - m_17) / s_17 end, 0.0) as z_17, coalesce(case when s_18 is null or s_18 = 0 then (case when tested_pct_reading_grade8_1819 is not null then 0.0 end) else (tested_pct_reading_grade8_1819 - m_18) / s_18 end, 0.0) as z_18, coalesce(case when s_19 is null or s_19 = 0 then (case when total_students_2021 is not null then 0.0 end) else (total_students_2021 - m_19) / s_19 end, 0.0) as z_19, coalesce(case when s_20 is null or s_20 = 0 then (case when free_lunch_pct_2021 is not null then 0.0 end) else (free_lunch_pct_2021 - m_20) / s_20 end, 0.0) as z_20, coalesce(case when s_21 is null or s_21 = 0 then (case when ada_pct_2021 is not null then 0.0 end) else (ada_pct_2021 - m_21) / s_21 end, 0.0) as z_21, coalesce(case when s_22 is null or s_22 = 0 then (case when white_students_2021 is not null then 0.0 end) else (white_students_2021 - m_22) / s_22 end, 0.0) as z_22, coalesce(case when s_23 is null or s_23 = 0 then (case when black_students_2021 is not null then 0.0 end) else (black_students_2021 - m_23) / s_23 end, 0.0) as z_23, coalesce(case when s_24 is null or s_24 = 0 then (case when hispanic_students_2021 is not null then 0.0 end) else (hispanic_students_2021 - m_24) / s_24 end, 0.0) as z_24, coalesce(case when s_25 is null or s_25 = 0 then (case when asian_students_2021 is not null then 0.0 end) else (asian_students_2021 - m_25) / s_25 end, 0.0) as z_25, coalesce(case when s_26 is null or s_26 = 0 then (case when avg_score_math_all_grade3_2021 is not null then 0.0 end) else (avg_score_math_all_grade3_2021 - m_26) / s_26 end, 0.0) as z_26, coalesce(case when s_27 is null or s_27 = 0 then (case when tested_pct_math_grade3_2021 is not null then 0.0 end) else (tested_pct_math_grade3_2021 - m_27) / s_27 end, 0.0) as z_27, coalesce(case when s_28 is null or s_28 = 0 then (case when avg_score_math_all_grade5_2021 is not null then 0.0 end) else (avg_score_math_all_grade5_2021 - m_28) / s_28 end, 0.0) as z_28, coalesce(case when s_29 is null or s_29 = 0 then (case when tested_pct_math_grade5_2021 is not null then 0.0 end) else (tested_pct_math_grade5_2021 - m_29) / s_29 end, 0.0) as z_29, coalesce(case when s_30 is null or s_30 = 0 then (case when avg_score_math_all_grade8_2021 is not null then 0.0 end) else (avg_score_math_all_grade8_2021 - m_30) / s_30 end, 0.0) as z_30, coalesce(case when s_31 is null or s_31 = 0 then (case when tested_pct_math_grade8_2021 is not null then 0.0 end) else (tested_pct_math_grade8_2021 - m_31) / s_31 end, 0.0) as z_31, coalesce(case when s_32 is null or s_32 = 0 then (case when avg_score_reading_all_grade3_2021 is not null then 0.0 end) else (avg_score_reading_all_grade3_2021 - m_32) / s_32 end, 0.0) as z_32, coalesce(case when s_33 is null or s_33 = 0 then (case when tested_pct_reading_grade3_2021 is not null then 0.0 end) else (tested_pct_reading_grade3_2021 - m_33) / s_33 end, 0.0) as z_33, coalesce(case when s_34 is null or s_34 = 0 then (case when avg_score_reading_all_grade5_2021 is not null then 0.0 end) else (avg_score_reading_all_grade5_2021 - m_34) / s_34 end, 0.0) as z_34, coalesce(case when s_35 is null or s_35 = 0 then (case when tested_pct_reading_grade5_2021 is not null then 0.0 end) else (tested_pct_reading_grade5_2021 - m_35) / s_35 end, 0.0) as z_35, coalesce(case when s_36 is null or s_36 = 0 then (case when avg_score_reading_all_grade8_2021 is not null then 0.0 end) else (avg_score_reading_all_grade8_2021 - m_36) / s_36 end, 0.0) as z_36, coalesce(case when s_37 is null or s_37 = 0 then (case when tested_pct_reading_grade8_2021 is not null then 0.0 end) else (tested_pct_reading_grade8_2021 - m_37) / s_37 end, 0.0) as z_37, coalesce(case when s_38 is null or s_38 = 0 then (case when on_campus_pct_2020_10 is not null then 0.0 end) else (on_campus_pct_2020_10 - m_38) / s_38 end, 0.0) as z_38, coalesce(case when s_39 is null or s_39 = 0 then (case when unemployed_rate_19 is not null then 0.0 end) else (unemployed_rate_19 - m_39) / s_39 end, 0.0) as z_39, coalesce(case when s_40 is null or s_40 = 0 then (case when unemployed_rate_21 is not null then 0.0 end) else (unemployed_rate_21 - m_40) / s_40 end, 0.0) as z_40, coalesce(case when s_41 is null or s_41 = 0 then (case when total_pop_10 is not null then 0.0 end) else (total_pop_10 - m_41) / s_41 end, 0.0) as z_41, coalesce(case when s_42 is null or s_42 = 0 then (case when households_10 is not null then 0.0 end) else (households_10 - m_42) / s_42 end, 0.0) as z_42 from m, mom),
pairs as (
  select a.district_id as qid, b.district_id as rid, b.label_math as rlab, (a.z_0 - b.z_0) * (a.z_0 - b.z_0) + (a.z_1 - b.z_1) * (a.z_1 - b.z_1) + (a.z_2 - b.z_2) * (a.z_2 - b.z_2) + (a.z_3 - b.z_3) * (a.z_3 - b.z_3) + (a.z_4 - b.z_4) * (a.z_4 - b.z_4) + (a.z_5 - b.z_5) * (a.z_5 - b.z_5) + (a.z_6 - b.z_6) * (a.z_6 - b.z_6) + (a.z_7 - b.z_7) * (a.z_7 - b.z_7) + (a.z_8 - b.z_8) * (a.z_8 - b.z_8) + (a.z_9 - b.z_9) * (a.z_9 - b.z_9) + (a.z_10 - b.z_10) * (a.z_10 - b.z_10) + (a.z_11 - b.z_11) * (a.z_11 - b.z_11) + (a.z_12 - b.z_12) * (a.z_12 - b.z_12) + (a.z_13 - b.z_13) * (a.z_13 - b.z_13) + (a.z_14 - b.z_14) * (a.z_14 - b.z_14) + (a.z_15 - b.z_15) * (a.z_15 - b.z_15) + (a.z_16 - b.z_16) * (a.z_16 - b.z_16) + (a.z_17 - b.z_17) * (a.z_17 - b.z_17) + (a.z_18 - b.z_18) * (a.z_18 - b.z_18) + (a.z_19 - b.z_19) * (a.z_19 - b.z_19) + (a.z_20 - b.z_20) * (a.z_20 - b.z_20) + (a.z_21 - b.z_21) * (a.z_21 - b.z_21) + (a.z_22 - b.z_22) * (a.z_22 - b.z_22) + (a.z_23 - b.z_23) * (a.z_23 - b.z_23) + (a.z_24 - b.z_24) * (a.z_24 - b.z_24) + (a.z_25 - b.z_25) * (a.z_25 - b.z_25) + (a.z_26 - b.z_26) * (a.z_26 - b.z_26) + (a.z_27 - b.z_27) * (a.z_27 - b.z_27) + (a.z_28 - b.z_28) * (a.z_28 - b.z_28) + (a.z_29 - b.z_29) * (a.z_29 - b.z_29) + (a.z_30 - b.z_30) * (a.z_30 - b.z_30) + (a.z_31 - b.z_31) * (a.z_31 - b.z_31) + (a.z_32 - b.z_32) * (a.z_32 - b.z_32) + (a.z_33 - b.z_33) * (a.z_33 - b.z_33) + (a.z_34 - b.z_34) * (a.z_34 - b.z_34) + (a.z_35 - b.z_35) * (a.z_35 - b.z_35) + (a.z_36 - b.z_36) * (a.z_36 - b.z_36) + (a.z_37 - b.z_37) * (a.z_37 - b.z_37) + (a.z_38 - b.z_38) * (a.z_38 - b.z_38) + (a.z_39 - b.z_39) * (a.z_39 - b.z_39) + (a.z_40 - b.z_40) * (a.z_40 - b.z_40) + (a.z_41 - b.z_41) * (a.z_41 - b.z_41) + (a.z_42 - b.z_42) * (a.z_42 - b.z_42) as d2
  from zt a join zt b on a.split = 'test' and b.split = 'train'
),
nn as (select *, row_number() over (partition by qid order by d2, rid) as rn from pairs),
votes as (select qid, rlab, count(*) as v from nn where rn <= 3 group by qid, rlab),
pick as (select qid, rlab, row_number() over (partition by qid order by v desc, rlab) as r from votes)
select t.district_id, t.label_math, p.rlab::int as prediction from zt t join pick p on p.qid = t.district_id and p.r = 1
