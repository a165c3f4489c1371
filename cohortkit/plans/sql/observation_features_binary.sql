-- 0/1 per person and observation set, with the outcome label.
with sets as (
  select distinct concept_id as match_value, set_name from concept_set
  where domain_id = 'Observation' and concept_id is not null
),
tagged as (
  select e.person_id, 1 as v,
    case when s.set_name is not null then s.set_name end as set_name
  from observation_events e left join sets s on e.observation_concept_id = s.match_value
)
, piv as (
select person_id,
  max(case when set_name = 'obs_tobacco_smoking_status' then 1 else 0 end)::int as obs_tobacco_smoking_status,
  max(case when set_name = 'obs_alcohol_intake' then 1 else 0 end)::int as obs_alcohol_intake,
  max(case when set_name = 'obs_pain_severity_score' then 1 else 0 end)::int as obs_pain_severity_score,
  max(case when set_name = 'obs_body_mass_index' then 1 else 0 end)::int as obs_body_mass_index,
  max(case when set_name = 'obs_history_of_travel' then 1 else 0 end)::int as obs_history_of_travel,
  max(case when set_name = 'obs_exposure_to_infectious' then 1 else 0 end)::int as obs_exposure_to_infectious,
  max(case when set_name = 'obs_housing_status' then 1 else 0 end)::int as obs_housing_status,
  max(case when set_name = 'obs_employment_status' then 1 else 0 end)::int as obs_employment_status,
  max(case when set_name = 'obs_oxygen_saturation_category' then 1 else 0 end)::int as obs_oxygen_saturation_category,
  max(case when set_name = 'obs_fall_risk_assessment' then 1 else 0 end)::int as obs_fall_risk_assessment,
  max(case when set_name = 'obs_vaccination_status' then 1 else 0 end)::int as obs_vaccination_status,
  max(case when set_name = 'obs_sleep_quality' then 1 else 0 end)::int as obs_sleep_quality,
  max(case when set_name = 'obs_physical_activity_level' then 1 else 0 end)::int as obs_physical_activity_level,
  max(case when set_name = 'obs_dietary_habit' then 1 else 0 end)::int as obs_dietary_habit,
  max(case when set_name = 'obs_family_history_of' then 1 else 0 end)::int as obs_family_history_of,
  max(case when set_name = 'obs_mobility_assessment' then 1 else 0 end)::int as obs_mobility_assessment,
  max(case when set_name = 'obs_cognitive_status' then 1 else 0 end)::int as obs_cognitive_status,
  max(case when set_name = 'obs_marital_status' then 1 else 0 end)::int as obs_marital_status,
  max(case when set_name = 'obs_education_level' then 1 else 0 end)::int as obs_education_level,
  max(case when set_name = 'obs_long_term_care' then 1 else 0 end)::int as obs_long_term_care,
  max(case when set_name = 'obs_contact_with_confirmed' then 1 else 0 end)::int as obs_contact_with_confirmed,
  max(case when set_name = 'obs_symptom_onset_reported' then 1 else 0 end)::int as obs_symptom_onset_reported,
  max(case when set_name = 'obs_shortness_of_breath' then 1 else 0 end)::int as obs_shortness_of_breath,
  max(case when set_name = 'obs_self_reported_fatigue' then 1 else 0 end)::int as obs_self_reported_fatigue,
  max(case when set_name = 'obs_anosmia_reported' then 1 else 0 end)::int as obs_anosmia_reported,
  max(case when set_name = 'obs_home_oxygen_use' then 1 else 0 end)::int as obs_home_oxygen_use,
  max(case when set_name = 'obs_ventilator_dependence' then 1 else 0 end)::int as obs_ventilator_dependence,
  max(case when set_name = 'obs_dialysis_dependence' then 1 else 0 end)::int as obs_dialysis_dependence,
  max(case when set_name = 'obs_pregnancy_status' then 1 else 0 end)::int as obs_pregnancy_status,
  max(case when set_name = 'obs_blood_donor_status' then 1 else 0 end)::int as obs_blood_donor_status,
  max(case when set_name = 'obs_occupational_exposure' then 1 else 0 end)::int as obs_occupational_exposure
from tagged group by person_id
)
select piv.*, o.pasc_code_after_four_weeks from piv left join person_outcome o using (person_id)
