WITH records AS (
    SELECT DISTINCT 'Condition' AS domain, condition_occurrence_id AS id, person_id, visit_occurrence_id AS visit,
           condition_concept_name AS name, condition_start_date AS started, condition_end_date AS ended, loaded_at
    FROM condition_events
    UNION ALL
    SELECT DISTINCT 'Drug', drug_exposure_id, person_id, visit_occurrence_id, drug_concept_name,
           drug_exposure_start_date, drug_exposure_end_date, loaded_at
    FROM drug_exposure
    UNION ALL
    SELECT DISTINCT 'Observation', observation_id, person_id, visit_occurrence_id, observation_concept_name,
           observation_date, NULL, loaded_at
    FROM observation_events
), earlier AS (
    SELECT r.*, o.covid_index, r.loaded_at < CAST(o.covid_index AS TIMESTAMP) AS known,
           CAST(o.covid_index AS DATE) - CAST(r.started AS DATE) AS days
    FROM records r JOIN person_outcome o USING (person_id)
    WHERE r.started < o.covid_index
), counts AS (
    SELECT person_id, COUNT(DISTINCT visit) FILTER (known AND days <= 365) AS visits_year,
           MIN(days) FILTER (known) AS days_since_last, COUNT(*) FILTER (NOT known) AS unseen_records
    FROM earlier GROUP BY person_id
), sets AS (
    SELECT person_id,
           list_sort(list(DISTINCT set_name) FILTER (e.domain = 'Condition' AND days <= 365)) AS conditions_year,
           list_sort(list(DISTINCT set_name) FILTER (e.domain = 'Drug' AND ended >= covid_index)) AS active_drugs
    FROM earlier e JOIN concept_set s ON s.domain_id = e.domain AND s.concept_name = e.name
    WHERE known GROUP BY person_id
)
SELECT person_id, covid_index, COALESCE(conditions_year, []) AS conditions_year,
       COALESCE(active_drugs, []) AS active_drugs, COALESCE(visits_year, 0) AS visits_year,
       CAST(days_since_last AS INTEGER) AS days_since_last, COALESCE(unseen_records, 0) AS unseen_records
FROM person_outcome LEFT JOIN counts USING (person_id) LEFT JOIN sets USING (person_id)
