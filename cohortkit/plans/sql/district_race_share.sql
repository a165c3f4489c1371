-- Students per race group and their share of the four groups, per period.
select '1819' as period, 'white' as race, sum(white_students_1819)::bigint as students, sum(white_students_1819)::double / nullif(sum(white_students_1819) + sum(black_students_1819) + sum(hispanic_students_1819) + sum(asian_students_1819), 0) as share from district_periods
union all
select '1819' as period, 'black' as race, sum(black_students_1819)::bigint as students, sum(black_students_1819)::double / nullif(sum(white_students_1819) + sum(black_students_1819) + sum(hispanic_students_1819) + sum(asian_students_1819), 0) as share from district_periods
union all
select '1819' as period, 'hispanic' as race, sum(hispanic_students_1819)::bigint as students, sum(hispanic_students_1819)::double / nullif(sum(white_students_1819) + sum(black_students_1819) + sum(hispanic_students_1819) + sum(asian_students_1819), 0) as share from district_periods
union all
select '1819' as period, 'asian' as race, sum(asian_students_1819)::bigint as students, sum(asian_students_1819)::double / nullif(sum(white_students_1819) + sum(black_students_1819) + sum(hispanic_students_1819) + sum(asian_students_1819), 0) as share from district_periods
union all
select '2021' as period, 'white' as race, sum(white_students_2021)::bigint as students, sum(white_students_2021)::double / nullif(sum(white_students_2021) + sum(black_students_2021) + sum(hispanic_students_2021) + sum(asian_students_2021), 0) as share from district_periods
union all
select '2021' as period, 'black' as race, sum(black_students_2021)::bigint as students, sum(black_students_2021)::double / nullif(sum(white_students_2021) + sum(black_students_2021) + sum(hispanic_students_2021) + sum(asian_students_2021), 0) as share from district_periods
union all
select '2021' as period, 'hispanic' as race, sum(hispanic_students_2021)::bigint as students, sum(hispanic_students_2021)::double / nullif(sum(white_students_2021) + sum(black_students_2021) + sum(hispanic_students_2021) + sum(asian_students_2021), 0) as share from district_periods
union all
select '2021' as period, 'asian' as race, sum(asian_students_2021)::bigint as students, sum(asian_students_2021)::double / nullif(sum(white_students_2021) + sum(black_students_2021) + sum(hispanic_students_2021) + sum(asian_students_2021), 0) as share from district_periods
