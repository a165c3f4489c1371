-- Longest matching condition duration per person and condition set (0 when none).
with sets as (
  select distinct concept_name as match_value, set_name from concept_set
  where domain_id = 'Condition' and concept_name is not null
),
tagged as (
  select e.person_id, e.condition_duration as v,
    case when s.set_name is not null then s.set_name when e.condition_concept_name is not null then 'other_cond' end as set_name
  from condition_events e left join sets s on e.condition_concept_name = s.match_value
)
select person_id,
  coalesce(max(case when set_name = 'allergic_rhinitis_cond' then v end), 0)::int as allergic_rhinitis_cond,
  coalesce(max(case when set_name = 'anemia_cond' then v end), 0)::int as anemia_cond,
  coalesce(max(case when set_name = 'anxiety_disorder_cond' then v end), 0)::int as anxiety_disorder_cond,
  coalesce(max(case when set_name = 'asthma_cond' then v end), 0)::int as asthma_cond,
  coalesce(max(case when set_name = 'atrial_fibrillation_cond' then v end), 0)::int as atrial_fibrillation_cond,
  coalesce(max(case when set_name = 'brain_injury_cond' then v end), 0)::int as brain_injury_cond,
  coalesce(max(case when set_name = 'chest_pain_cond' then v end), 0)::int as chest_pain_cond,
  coalesce(max(case when set_name = 'cough_cond' then v end), 0)::int as cough_cond,
  coalesce(max(case when set_name = 'covid_cond' then v end), 0)::int as covid_cond,
  coalesce(max(case when set_name = 'deformity_of_foot_cond' then v end), 0)::int as deformity_of_foot_cond,
  coalesce(max(case when set_name = 'depressive_disorder_cond' then v end), 0)::int as depressive_disorder_cond,
  coalesce(max(case when set_name = 'dizziness_cond' then v end), 0)::int as dizziness_cond,
  coalesce(max(case when set_name = 'dyspnea_cond' then v end), 0)::int as dyspnea_cond,
  coalesce(max(case when set_name = 'fatigue_cond' then v end), 0)::int as fatigue_cond,
  coalesce(max(case when set_name = 'fever_cond' then v end), 0)::int as fever_cond,
  coalesce(max(case when set_name = 'headache_cond' then v end), 0)::int as headache_cond,
  coalesce(max(case when set_name = 'hernia_cond' then v end), 0)::int as hernia_cond,
  coalesce(max(case when set_name = 'hypertension_cond' then v end), 0)::int as hypertension_cond,
  coalesce(max(case when set_name = 'insomnia_cond' then v end), 0)::int as insomnia_cond,
  coalesce(max(case when set_name = 'joint_effusion_cond' then v end), 0)::int as joint_effusion_cond,
  coalesce(max(case when set_name = 'loss_of_smell_cond' then v end), 0)::int as loss_of_smell_cond,
  coalesce(max(case when set_name = 'loss_of_taste_cond' then v end), 0)::int as loss_of_taste_cond,
  coalesce(max(case when set_name = 'migraine_cond' then v end), 0)::int as migraine_cond,
  coalesce(max(case when set_name = 'other_cond' then v end), 0)::int as other_cond
from tagged group by person_id
