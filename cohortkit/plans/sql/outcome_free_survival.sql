WITH latest AS (
    SELECT person_id, MAX(day) AS last FROM (
        SELECT person_id, condition_start_date AS day FROM condition_events
        UNION ALL SELECT person_id, drug_exposure_start_date FROM drug_exposure
        UNION ALL SELECT person_id, observation_date FROM observation_events)
    GROUP BY person_id
), observed AS (
    SELECT gender_concept_name AS gender, COALESCE(pasc_code_after_four_weeks = 1, FALSE) AS hit,
           CASE WHEN pasc_code_after_four_weeks = 1 THEN time_to_pasc
                ELSE CAST(last AS DATE) - CAST(covid_index AS DATE) END AS day
    FROM person_outcome JOIN person USING (person_id) LEFT JOIN latest USING (person_id)
), steps AS (
    SELECT e.gender, e.day, COUNT(*) AS at_risk, COUNT(*) FILTER (o.hit AND o.day = e.day) AS outcomes
    FROM (SELECT DISTINCT gender, day FROM observed WHERE hit AND day >= 0) e
    JOIN observed o ON o.gender IS NOT DISTINCT FROM e.gender AND o.day >= e.day
    GROUP BY e.gender, e.day
)
SELECT gender AS gender_concept_name, CAST(day AS INTEGER) AS day, at_risk, outcomes,
       PRODUCT(1 - outcomes / at_risk) OVER (PARTITION BY gender ORDER BY day) AS free_share
FROM steps
