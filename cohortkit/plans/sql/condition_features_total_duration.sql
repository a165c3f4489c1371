-- Summed duration of distinct matching condition occurrences per person and set.
with sets as (
  select distinct concept_name as match_value, set_name from concept_set
  where domain_id = 'Condition' and concept_name is not null
),
tagged as (
  select e.person_id, e.condition_duration as v,
    case when s.set_name is not null then s.set_name when e.condition_concept_name is not null then 'other_cond' end as set_name
  from (select distinct * from condition_events) e left join sets s on e.condition_concept_name = s.match_value
)
select person_id,
  coalesce(sum(case when set_name = 'allergic_rhinitis_cond' then v end), 0)::bigint as allergic_rhinitis_cond,
  coalesce(sum(case when set_name = 'anemia_cond' then v end), 0)::bigint as anemia_cond,
  coalesce(sum(case when set_name = 'anxiety_disorder_cond' then v end), 0)::bigint as anxiety_disorder_cond,
  coalesce(sum(case when set_name = 'asthma_cond' then v end), 0)::bigint as asthma_cond,
  coalesce(sum(case when set_name = 'atrial_fibrillation_cond' then v end), 0)::bigint as atrial_fibrillation_cond,
  coalesce(sum(case when set_name = 'brain_injury_cond' then v end), 0)::bigint as brain_injury_cond,
  coalesce(sum(case when set_name = 'chest_pain_cond' then v end), 0)::bigint as chest_pain_cond,
  coalesce(sum(case when set_name = 'cough_cond' then v end), 0)::bigint as cough_cond,
  coalesce(sum(case when set_name = 'covid_cond' then v end), 0)::bigint as covid_cond,
  coalesce(sum(case when set_name = 'deformity_of_foot_cond' then v end), 0)::bigint as deformity_of_foot_cond,
  coalesce(sum(case when set_name = 'depressive_disorder_cond' then v end), 0)::bigint as depressive_disorder_cond,
  coalesce(sum(case when set_name = 'dizziness_cond' then v end), 0)::bigint as dizziness_cond,
  coalesce(sum(case when set_name = 'dyspnea_cond' then v end), 0)::bigint as dyspnea_cond,
  coalesce(sum(case when set_name = 'fatigue_cond' then v end), 0)::bigint as fatigue_cond,
  coalesce(sum(case when set_name = 'fever_cond' then v end), 0)::bigint as fever_cond,
  coalesce(sum(case when set_name = 'headache_cond' then v end), 0)::bigint as headache_cond,
  coalesce(sum(case when set_name = 'hernia_cond' then v end), 0)::bigint as hernia_cond,
  coalesce(sum(case when set_name = 'hypertension_cond' then v end), 0)::bigint as hypertension_cond,
  coalesce(sum(case when set_name = 'insomnia_cond' then v end), 0)::bigint as insomnia_cond,
  coalesce(sum(case when set_name = 'joint_effusion_cond' then v end), 0)::bigint as joint_effusion_cond,
  coalesce(sum(case when set_name = 'loss_of_smell_cond' then v end), 0)::bigint as loss_of_smell_cond,
  coalesce(sum(case when set_name = 'loss_of_taste_cond' then v end), 0)::bigint as loss_of_taste_cond,
  coalesce(sum(case when set_name = 'migraine_cond' then v end), 0)::bigint as migraine_cond,
  coalesce(sum(case when set_name = 'other_cond' then v end), 0)::bigint as other_cond
from tagged group by person_id
