-- Longest observation period per person and observation set, with the outcome label.
with sets as (
  select distinct concept_id as match_value, set_name from concept_set
  where domain_id = 'Observation' and concept_id is not null
),
tagged as (
  select e.person_id, e.observation_period_duration as v,
    case when s.set_name is not null then s.set_name end as set_name
  from observation_events e left join sets s on e.observation_concept_id = s.match_value
)
, piv as (
select person_id,
  coalesce(max(case when set_name = 'obs_tobacco_smoking_status' then v end), 0)::int as obs_tobacco_smoking_status,
  coalesce(max(case when set_name = 'obs_alcohol_intake' then v end), 0)::int as obs_alcohol_intake,
  coalesce(max(case when set_name = 'obs_pain_severity_score' then v end), 0)::int as obs_pain_severity_score,
  coalesce(max(case when set_name = 'obs_body_mass_index' then v end), 0)::int as obs_body_mass_index,
  coalesce(max(case when set_name = 'obs_history_of_travel' then v end), 0)::int as obs_history_of_travel,
  coalesce(max(case when set_name = 'obs_exposure_to_infectious' then v end), 0)::int as obs_exposure_to_infectious,
  coalesce(max(case when set_name = 'obs_housing_status' then v end), 0)::int as obs_housing_status,
  coalesce(max(case when set_name = 'obs_employment_status' then v end), 0)::int as obs_employment_status,
  coalesce(max(case when set_name = 'obs_oxygen_saturation_category' then v end), 0)::int as obs_oxygen_saturation_category,
  coalesce(max(case when set_name = 'obs_fall_risk_assessment' then v end), 0)::int as obs_fall_risk_assessment,
  coalesce(max(case when set_name = 'obs_vaccination_status' then v end), 0)::int as obs_vaccination_status,
  coalesce(max(case when set_name = 'obs_sleep_quality' then v end), 0)::int as obs_sleep_quality,
  coalesce(max(case when set_name = 'obs_physical_activity_level' then v end), 0)::int as obs_physical_activity_level,
  coalesce(max(case when set_name = 'obs_dietary_habit' then v end), 0)::int as obs_dietary_habit,
  coalesce(max(case when set_name = 'obs_family_history_of' then v end), 0)::int as obs_family_history_of,
  coalesce(max(case when set_name = 'obs_mobility_assessment' then v end), 0)::int as obs_mobility_assessment,
  coalesce(max(case when set_name = 'obs_cognitive_status' then v end), 0)::int as obs_cognitive_status,
  coalesce(max(case when set_name = 'obs_marital_status' then v end), 0)::int as obs_marital_status,
  coalesce(max(case when set_name = 'obs_education_level' then v end), 0)::int as obs_education_level,
  coalesce(max(case when set_name = 'obs_long_term_care' then v end), 0)::int as obs_long_term_care,
  coalesce(max(case when set_name = 'obs_contact_with_confirmed' then v end), 0)::int as obs_contact_with_confirmed,
  coalesce(max(case when set_name = 'obs_symptom_onset_reported' then v end), 0)::int as obs_symptom_onset_reported,
  coalesce(max(case when set_name = 'obs_shortness_of_breath' then v end), 0)::int as obs_shortness_of_breath,
  coalesce(max(case when set_name = 'obs_self_reported_fatigue' then v end), 0)::int as obs_self_reported_fatigue,
  coalesce(max(case when set_name = 'obs_anosmia_reported' then v end), 0)::int as obs_anosmia_reported,
  coalesce(max(case when set_name = 'obs_home_oxygen_use' then v end), 0)::int as obs_home_oxygen_use,
  coalesce(max(case when set_name = 'obs_ventilator_dependence' then v end), 0)::int as obs_ventilator_dependence,
  coalesce(max(case when set_name = 'obs_dialysis_dependence' then v end), 0)::int as obs_dialysis_dependence,
  coalesce(max(case when set_name = 'obs_pregnancy_status' then v end), 0)::int as obs_pregnancy_status,
  coalesce(max(case when set_name = 'obs_blood_donor_status' then v end), 0)::int as obs_blood_donor_status,
  coalesce(max(case when set_name = 'obs_occupational_exposure' then v end), 0)::int as obs_occupational_exposure
from tagged group by person_id
)
select piv.*, o.pasc_code_after_four_weeks from piv left join person_outcome o using (person_id)
