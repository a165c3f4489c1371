-- One row per distinct (features, label) profile with the smallest person_id and the row count.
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
), g as (
  select min(person_id) as person_id, count(*) as persons, allergic_rhinitis_cond, anemia_cond, anxiety_disorder_cond, asthma_cond, atrial_fibrillation_cond, brain_injury_cond, chest_pain_cond, cough_cond, covid_cond, deformity_of_foot_cond, depressive_disorder_cond, dizziness_cond, dyspnea_cond, fatigue_cond, fever_cond, headache_cond, hernia_cond, hypertension_cond, insomnia_cond, joint_effusion_cond, loss_of_smell_cond, loss_of_taste_cond, migraine_cond, other_cond, age_infant, age_toddler, age_adolescent, age_young_adult, age_adult, age_older_adult, age_elderly, gender_fem, gender_mal, gender_unk, race_none, race_mult, race_unk, race_whi, race_his, race_asi, race_bla, race_nat, race_ind, ethnicity_unk, ethnicity_his, ethnicity_not_his, acetaminophen_drug, ibuprofen_drug, dexamethasone_drug, prednisone_drug, enoxaparin_drug, heparin_drug, azithromycin_drug, amoxicillin_drug, albuterol_drug, fluticasone_drug, metformin_drug, lisinopril_drug, atorvastatin_drug, remdesivir_drug, ondansetron_drug, famotidine_drug, melatonin_drug, cetirizine_drug, other_drug, pasc_code_after_four_weeks from wide group by allergic_rhinitis_cond, anemia_cond, anxiety_disorder_cond, asthma_cond, atrial_fibrillation_cond, brain_injury_cond, chest_pain_cond, cough_cond, covid_cond, deformity_of_foot_cond, depressive_disorder_cond, dizziness_cond, dyspnea_cond, fatigue_cond, fever_cond, headache_cond, hernia_cond, hypertension_cond, insomnia_cond, joint_effusion_cond, loss_of_smell_cond, loss_of_taste_cond, migraine_cond, other_cond, age_infant, age_toddler, age_adolescent, age_young_adult, age_adult, age_older_adult, age_elderly, gender_fem, gender_mal, gender_unk, race_none, race_mult, race_unk, race_whi, race_his, race_asi, race_bla, race_nat, race_ind, ethnicity_unk, ethnicity_his, ethnicity_not_his, acetaminophen_drug, ibuprofen_drug, dexamethasone_drug, prednisone_drug, enoxaparin_drug, heparin_drug, azithromycin_drug, amoxicillin_drug, albuterol_drug, fluticasone_drug, metformin_drug, lisinopril_drug, atorvastatin_drug, remdesivir_drug, ondansetron_drug, famotidine_drug, melatonin_drug, cetirizine_drug, other_drug, pasc_code_after_four_weeks
)
select person_id, persons, map(['allergic_rhinitis_cond', 'anemia_cond', 'anxiety_disorder_cond', 'asthma_cond', 'atrial_fibrillation_cond', 'brain_injury_cond', 'chest_pain_cond', 'cough_cond', 'covid_cond', 'deformity_of_foot_cond', 'depressive_disorder_cond', 'dizziness_cond', 'dyspnea_cond', 'fatigue_cond', 'fever_cond', 'headache_cond', 'hernia_cond', 'hypertension_cond', 'insomnia_cond', 'joint_effusion_cond', 'loss_of_smell_cond', 'loss_of_taste_cond', 'migraine_cond', 'other_cond', 'age_infant', 'age_toddler', 'age_adolescent', 'age_young_adult', 'age_adult', 'age_older_adult', 'age_elderly', 'gender_fem', 'gender_mal', 'gender_unk', 'race_none', 'race_mult', 'race_unk', 'race_whi', 'race_his', 'race_asi', 'race_bla', 'race_nat', 'race_ind', 'ethnicity_unk', 'ethnicity_his', 'ethnicity_not_his', 'acetaminophen_drug', 'ibuprofen_drug', 'dexamethasone_drug', 'prednisone_drug', 'enoxaparin_drug', 'heparin_drug', 'azithromycin_drug', 'amoxicillin_drug', 'albuterol_drug', 'fluticasone_drug', 'metformin_drug', 'lisinopril_drug', 'atorvastatin_drug', 'remdesivir_drug', 'ondansetron_drug', 'famotidine_drug', 'melatonin_drug', 'cetirizine_drug', 'other_drug'], [allergic_rhinitis_cond::int, anemia_cond::int, anxiety_disorder_cond::int, asthma_cond::int, atrial_fibrillation_cond::int, brain_injury_cond::int, chest_pain_cond::int, cough_cond::int, covid_cond::int, deformity_of_foot_cond::int, depressive_disorder_cond::int, dizziness_cond::int, dyspnea_cond::int, fatigue_cond::int, fever_cond::int, headache_cond::int, hernia_cond::int, hypertension_cond::int, insomnia_cond::int, joint_effusion_cond::int, loss_of_smell_cond::int, loss_of_taste_cond::int, migraine_cond::int, other_cond::int, age_infant::int, age_toddler::int, age_adolescent::int, age_young_adult::int, age_adult::int, age_older_adult::int, age_elderly::int, gender_fem::int, gender_mal::int, gender_unk::int, race_none::int, race_mult::int, race_unk::int, race_whi::int, race_his::int, race_asi::int, race_bla::int, race_nat::int, race_ind::int, ethnicity_unk::int, ethnicity_his::int, ethnicity_not_his::int, acetaminophen_drug::int, ibuprofen_drug::int, dexamethasone_drug::int, prednisone_drug::int, enoxaparin_drug::int, heparin_drug::int, azithromycin_drug::int, amoxicillin_drug::int, albuterol_drug::int, fluticasone_drug::int, metformin_drug::int, lisinopril_drug::int, atorvastatin_drug::int, remdesivir_drug::int, ondansetron_drug::int, famotidine_drug::int, melatonin_drug::int, cetirizine_drug::int, other_drug::int]) as features, pasc_code_after_four_weeks from g
