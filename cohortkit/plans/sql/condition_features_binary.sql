-- 0/1 per person and condition set: any matching condition row.
with sets as (
  select distinct concept_name as match_value, set_name from concept_set
  where domain_id = 'Condition' and concept_name is not null
),
tagged as (
  select e.person_id, 1 as v,
    case when s.set_name is not null then s.set_name when e.condition_concept_name is not null then 'other_cond' end as set_name
  from condition_events e left join sets s on e.condition_concept_name = s.match_value
)
select person_id,
  max(case when set_name = 'allergic_rhinitis_cond' then 1 else 0 end)::int as allergic_rhinitis_cond,
  max(case when set_name = 'anemia_cond' then 1 else 0 end)::int as anemia_cond,
  max(case when set_name = 'anxiety_disorder_cond' then 1 else 0 end)::int as anxiety_disorder_cond,
  max(case when set_name = 'asthma_cond' then 1 else 0 end)::int as asthma_cond,
  max(case when set_name = 'atrial_fibrillation_cond' then 1 else 0 end)::int as atrial_fibrillation_cond,
  max(case when set_name = 'brain_injury_cond' then 1 else 0 end)::int as brain_injury_cond,
  max(case when set_name = 'chest_pain_cond' then 1 else 0 end)::int as chest_pain_cond,
  max(case when set_name = 'cough_cond' then 1 else 0 end)::int as cough_cond,
  max(case when set_name = 'covid_cond' then 1 else 0 end)::int as covid_cond,
  max(case when set_name = 'deformity_of_foot_cond' then 1 else 0 end)::int as deformity_of_foot_cond,
  max(case when set_name = 'depressive_disorder_cond' then 1 else 0 end)::int as depressive_disorder_cond,
  max(case when set_name = 'dizziness_cond' then 1 else 0 end)::int as dizziness_cond,
  max(case when set_name = 'dyspnea_cond' then 1 else 0 end)::int as dyspnea_cond,
  max(case when set_name = 'fatigue_cond' then 1 else 0 end)::int as fatigue_cond,
  max(case when set_name = 'fever_cond' then 1 else 0 end)::int as fever_cond,
  max(case when set_name = 'headache_cond' then 1 else 0 end)::int as headache_cond,
  max(case when set_name = 'hernia_cond' then 1 else 0 end)::int as hernia_cond,
  max(case when set_name = 'hypertension_cond' then 1 else 0 end)::int as hypertension_cond,
  max(case when set_name = 'insomnia_cond' then 1 else 0 end)::int as insomnia_cond,
  max(case when set_name = 'joint_effusion_cond' then 1 else 0 end)::int as joint_effusion_cond,
  max(case when set_name = 'loss_of_smell_cond' then 1 else 0 end)::int as loss_of_smell_cond,
  max(case when set_name = 'loss_of_taste_cond' then 1 else 0 end)::int as loss_of_taste_cond,
  max(case when set_name = 'migraine_cond' then 1 else 0 end)::int as migraine_cond,
  max(case when set_name = 'other_cond' then 1 else 0 end)::int as other_cond
from tagged group by person_id
