WITH starts AS (
    SELECT person_id, set_name, MIN(drug_exposure_start_date) AS day
    FROM drug_exposure JOIN person_outcome USING (person_id)
    JOIN concept_set s ON s.domain_id = 'Drug' AND s.concept_name = drug_concept_name
    WHERE drug_exposure_start_date >= covid_index
    GROUP BY person_id, set_name
), steps AS (
    SELECT person_id, day, string_agg(set_name, ' + ' ORDER BY set_name) AS step FROM starts GROUP BY person_id, day
), paths AS (
    SELECT pasc_code_after_four_weeks = 1 AS hit, COALESCE(path, []) AS path
    FROM person_outcome LEFT JOIN (SELECT person_id, list(step ORDER BY day) AS path FROM steps GROUP BY person_id)
    USING (person_id)
), beginnings AS (
    SELECT hit, path, unnest(range(len(path) + 1)) AS steps FROM paths
)
SELECT COALESCE(array_to_string(path[1:steps], ' > '), '') AS pathway, CAST(steps AS INTEGER) AS steps, COUNT(*) AS persons,
       COUNT(*) FILTER (len(path) = steps) AS ended, AVG(CASE WHEN hit THEN 1 ELSE 0 END) AS outcome_share
FROM beginnings GROUP BY ALL
