-- Population variance of every diagnosis feature and whether it exceeds 0.8 * (1 - 0.8).
with cond as (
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
),
drug as (
with sets as (
  select distinct concept_name as match_value, set_name from concept_set
  where domain_id = 'Drug' and concept_name is not null
),
tagged as (
  select e.person_id, e.drug_exposure_duration as v,
    case when s.set_name is not null then s.set_name when e.drug_concept_name is not null then 'other_drug' end as set_name
  from drug_exposure e left join sets s on e.drug_concept_name = s.match_value
)
select person_id,
  coalesce(max(case when set_name = 'acetaminophen_drug' then v end), 0)::int as acetaminophen_drug,
  coalesce(max(case when set_name = 'ibuprofen_drug' then v end), 0)::int as ibuprofen_drug,
  coalesce(max(case when set_name = 'dexamethasone_drug' then v end), 0)::int as dexamethasone_drug,
  coalesce(max(case when set_name = 'prednisone_drug' then v end), 0)::int as prednisone_drug,
  coalesce(max(case when set_name = 'enoxaparin_drug' then v end), 0)::int as enoxaparin_drug,
  coalesce(max(case when set_name = 'heparin_drug' then v end), 0)::int as heparin_drug,
  coalesce(max(case when set_name = 'azithromycin_drug' then v end), 0)::int as azithromycin_drug,
  coalesce(max(case when set_name = 'amoxicillin_drug' then v end), 0)::int as amoxicillin_drug,
  coalesce(max(case when set_name = 'albuterol_drug' then v end), 0)::int as albuterol_drug,
  coalesce(max(case when set_name = 'fluticasone_drug' then v end), 0)::int as fluticasone_drug,
  coalesce(max(case when set_name = 'metformin_drug' then v end), 0)::int as metformin_drug,
  coalesce(max(case when set_name = 'lisinopril_drug' then v end), 0)::int as lisinopril_drug,
  coalesce(max(case when set_name = 'atorvastatin_drug' then v end), 0)::int as atorvastatin_drug,
  coalesce(max(case when set_name = 'remdesivir_drug' then v end), 0)::int as remdesivir_drug,
  coalesce(max(case when set_name = 'ondansetron_drug' then v end), 0)::int as ondansetron_drug,
  coalesce(max(case when set_name = 'famotidine_drug' then v end), 0)::int as famotidine_drug,
  coalesce(max(case when set_name = 'melatonin_drug' then v end), 0)::int as melatonin_drug,
  coalesce(max(case when set_name = 'cetirizine_drug' then v end), 0)::int as cetirizine_drug,
  coalesce(max(case when set_name = 'other_drug' then v end), 0)::int as other_drug
from tagged group by person_id
),
dem as (
select person_id,
  case when (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) < 2 then 1 else 0 end as age_infant,
  case when (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) >= 2 and (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) < 4 then 1 else 0 end as age_toddler,
  case when (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) >= 4 and (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) < 14 then 1 else 0 end as age_adolescent,
  case when (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) >= 14 and (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) < 30 then 1 else 0 end as age_young_adult,
  case when (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) >= 30 and (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) < 50 then 1 else 0 end as age_adult,
  case when (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) >= 50 and (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) < 90 then 1 else 0 end as age_older_adult,
  case when is_age_90_or_older = 'true' then 1 else 0 end as age_elderly,
  case when gender_concept_name = 'FEMALE' then 1 else 0 end as gender_fem,
  case when gender_concept_name = 'MALE' then 1 else 0 end as gender_mal,
  case when gender_concept_name in ('FEMALE', 'MALE') then 0 else 1 end as gender_unk,
  case when race_concept_name = 'None' then 1 else 0 end as race_none,
  case when race_concept_name = 'Multiple race' then 1 else 0 end as race_mult,
  case when race_concept_name = 'Unknown' then 1 else 0 end as race_unk,
  case when race_concept_name = 'White' then 1 else 0 end as race_whi,
  case when race_concept_name = 'Hispanic' then 1 else 0 end as race_his,
  case when race_concept_name = 'Asian' then 1 else 0 end as race_asi,
  case when race_concept_name = 'Black or African American' then 1 else 0 end as race_bla,
  case when race_concept_name = 'Native Hawaiian or Other Pacific Islander' then 1 else 0 end as race_nat,
  case when race_concept_name = 'American Indian or Alaska Native' then 1 else 0 end as race_ind,
  case when ethnicity_concept_name in ('Unknown', 'No matching concept') then 1 else 0 end as ethnicity_unk,
  case when ethnicity_concept_name = 'Hispanic or Latino' then 1 else 0 end as ethnicity_his,
  case when ethnicity_concept_name = 'Not Hispanic or Latino' then 1 else 0 end as ethnicity_not_his,
  (case when regexp_matches(o.age_at_index, '^-?\d+(\.0+)?$') then regexp_extract(o.age_at_index, '^(-?\d+)', 1)::int end) as age,
  o.pasc_code_after_four_weeks
from person p join person_outcome o using (person_id)
where p.cohort = 'train'
),
wide as (
  select cond.*, d.age_infant, d.age_toddler, d.age_adolescent, d.age_young_adult, d.age_adult, d.age_older_adult, d.age_elderly, d.gender_fem, d.gender_mal, d.gender_unk, d.race_none, d.race_mult, d.race_unk, d.race_whi, d.race_his, d.race_asi, d.race_bla, d.race_nat, d.race_ind, d.ethnicity_unk, d.ethnicity_his, d.ethnicity_not_his, drug.acetaminophen_drug, drug.ibuprofen_drug, drug.dexamethasone_drug, drug.prednisone_drug, drug.enoxaparin_drug, drug.heparin_drug, drug.azithromycin_drug, drug.amoxicillin_drug, drug.albuterol_drug, drug.fluticasone_drug, drug.metformin_drug, drug.lisinopril_drug, drug.atorvastatin_drug, drug.remdesivir_drug, drug.ondansetron_drug, drug.famotidine_drug, drug.melatonin_drug, drug.cetirizine_drug, drug.other_drug, d.pasc_code_after_four_weeks
  from cond join dem d using (person_id) join drug using (person_id)
)select 'allergic_rhinitis_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(allergic_rhinitis_cond::double) as variance, case when var_pop(allergic_rhinitis_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'anemia_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(anemia_cond::double) as variance, case when var_pop(anemia_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'anxiety_disorder_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(anxiety_disorder_cond::double) as variance, case when var_pop(anxiety_disorder_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'asthma_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(asthma_cond::double) as variance, case when var_pop(asthma_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'atrial_fibrillation_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(atrial_fibrillation_cond::double) as variance, case when var_pop(atrial_fibrillation_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'brain_injury_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(brain_injury_cond::double) as variance, case when var_pop(brain_injury_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'chest_pain_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(chest_pain_cond::double) as variance, case when var_pop(chest_pain_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'cough_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(cough_cond::double) as variance, case when var_pop(cough_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'covid_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(covid_cond::double) as variance, case when var_pop(covid_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'deformity_of_foot_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(deformity_of_foot_cond::double) as variance, case when var_pop(deformity_of_foot_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'depressive_disorder_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(depressive_disorder_cond::double) as variance, case when var_pop(depressive_disorder_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'dizziness_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(dizziness_cond::double) as variance, case when var_pop(dizziness_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'dyspnea_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(dyspnea_cond::double) as variance, case when var_pop(dyspnea_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'fatigue_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(fatigue_cond::double) as variance, case when var_pop(fatigue_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'fever_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(fever_cond::double) as variance, case when var_pop(fever_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'headache_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(headache_cond::double) as variance, case when var_pop(headache_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'hernia_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(hernia_cond::double) as variance, case when var_pop(hernia_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'hypertension_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(hypertension_cond::double) as variance, case when var_pop(hypertension_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'insomnia_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(insomnia_cond::double) as variance, case when var_pop(insomnia_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'joint_effusion_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(joint_effusion_cond::double) as variance, case when var_pop(joint_effusion_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'loss_of_smell_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(loss_of_smell_cond::double) as variance, case when var_pop(loss_of_smell_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'loss_of_taste_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(loss_of_taste_cond::double) as variance, case when var_pop(loss_of_taste_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'migraine_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(migraine_cond::double) as variance, case when var_pop(migraine_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'other_cond' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(other_cond::double) as variance, case when var_pop(other_cond::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'age_infant' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(age_infant::double) as variance, case when var_pop(age_infant::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'age_toddler' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(age_toddler::double) as variance, case when var_pop(age_toddler::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'age_adolescent' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(age_adolescent::double) as variance, case when var_pop(age_adolescent::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'age_young_adult' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(age_young_adult::double) as variance, case when var_pop(age_young_adult::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'age_adult' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(age_adult::double) as variance, case when var_pop(age_adult::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'age_older_adult' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(age_older_adult::double) as variance, case when var_pop(age_older_adult::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'age_elderly' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(age_elderly::double) as variance, case when var_pop(age_elderly::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'gender_fem' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(gender_fem::double) as variance, case when var_pop(gender_fem::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'gender_mal' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(gender_mal::double) as variance, case when var_pop(gender_mal::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'gender_unk' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(gender_unk::double) as variance, case when var_pop(gender_unk::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'race_none' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(race_none::double) as variance, case when var_pop(race_none::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'race_mult' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(race_mult::double) as variance, case when var_pop(race_mult::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'race_unk' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(race_unk::double) as variance, case when var_pop(race_unk::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'race_whi' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(race_whi::double) as variance, case when var_pop(race_whi::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'race_his' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(race_his::double) as variance, case when var_pop(race_his::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'race_asi' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(race_asi::double) as variance, case when var_pop(race_asi::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'race_bla' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(race_bla::double) as variance, case when var_pop(race_bla::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'race_nat' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(race_nat::double) as variance, case when var_pop(race_nat::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'race_ind' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(race_ind::double) as variance, case when var_pop(race_ind::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'ethnicity_unk' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(ethnicity_unk::double) as variance, case when var_pop(ethnicity_unk::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'ethnicity_his' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(ethnicity_his::double) as variance, case when var_pop(ethnicity_his::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'ethnicity_not_his' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(ethnicity_not_his::double) as variance, case when var_pop(ethnicity_not_his::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'acetaminophen_drug' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(acetaminophen_drug::double) as variance, case when var_pop(acetaminophen_drug::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'ibuprofen_drug' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(ibuprofen_drug::double) as variance, case when var_pop(ibuprofen_drug::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'dexamethasone_drug' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(dexamethasone_drug::double) as variance, case when var_pop(dexamethasone_drug::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'prednisone_drug' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(prednisone_drug::double) as variance, case when var_pop(prednisone_drug::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'enoxaparin_drug' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(enoxaparin_drug::double) as variance, case when var_pop(enoxaparin_drug::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'heparin_drug' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(heparin_drug::double) as variance, case when var_pop(heparin_drug::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'azithromycin_drug' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(azithromycin_drug::double) as variance, case when var_pop(azithromycin_drug::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'amoxicillin_drug' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(amoxicillin_drug::double) as variance, case when var_pop(amoxicillin_drug::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'albuterol_drug' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(albuterol_drug::double) as variance, case when var_pop(albuterol_drug::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'fluticasone_drug' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(fluticasone_drug::double) as variance, case when var_pop(fluticasone_drug::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'metformin_drug' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(metformin_drug::double) as variance, case when var_pop(metformin_drug::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'lisinopril_drug' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(lisinopril_drug::double) as variance, case when var_pop(lisinopril_drug::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'atorvastatin_drug' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(atorvastatin_drug::double) as variance, case when var_pop(atorvastatin_drug::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'remdesivir_drug' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(remdesivir_drug::double) as variance, case when var_pop(remdesivir_drug::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'ondansetron_drug' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(ondansetron_drug::double) as variance, case when var_pop(ondansetron_drug::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'famotidine_drug' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(famotidine_drug::double) as variance, case when var_pop(famotidine_drug::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'melatonin_drug' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(melatonin_drug::double) as variance, case when var_pop(melatonin_drug::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'cetirizine_drug' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(cetirizine_drug::double) as variance, case when var_pop(cetirizine_drug::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
union all
select 'other_drug' as feature, 'Variance Threshold' as method, 'None' as model, var_pop(other_drug::double) as variance, case when var_pop(other_drug::double) > 0.8 * (1 - 0.8) then 1 else 0 end as selected from wide
