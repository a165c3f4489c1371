-- z-scores of every diagnosis feature with the training part's mean and population deviation.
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
), sp as (
  select *, case when ('0x' || substr(md5('42:' || person_id), 1, 8))::bigint % 100 < 80 then 'train' else 'test' end as split from wide
),
mom as (select avg(allergic_rhinitis_cond::double) as m_0, stddev_pop(allergic_rhinitis_cond::double) as s_0, avg(anemia_cond::double) as m_1, stddev_pop(anemia_cond::double) as s_1, avg(anxiety_disorder_cond::double) as m_2, stddev_pop(anxiety_disorder_cond::double) as s_2, avg(asthma_cond::double) as m_3, stddev_pop(asthma_cond::double) as s_3, avg(atrial_fibrillation_cond::double) as m_4, stddev_pop(atrial_fibrillation_cond::double) as s_4, avg(brain_injury_cond::double) as m_5, stddev_pop(brain_injury_cond::double) as s_5, avg(chest_pain_cond::double) as m_6, stddev_pop(chest_pain_cond::double) as s_6, avg(cough_cond::double) as m_7, stddev_pop(cough_cond::double) as s_7, avg(covid_cond::double) as m_8, stddev_pop(covid_cond::double) as s_8, avg(deformity_of_foot_cond::double) as m_9, stddev_pop(deformity_of_foot_cond::double) as s_9, avg(depressive_disorder_cond::double) as m_10, stddev_pop(depressive_disorder_cond::double) as s_10, avg(dizziness_cond::double) as m_11, stddev_pop(dizziness_cond::double) as s_11, avg(dyspnea_cond::double) as m_12, stddev_pop(dyspnea_cond::double) as s_12, avg(fatigue_cond::double) as m_13, stddev_pop(fatigue_cond::double) as s_13, avg(fever_cond::double) as m_14, stddev_pop(fever_cond::double) as s_14, avg(headache_cond::double) as m_15, stddev_pop(headache_cond::double) as s_15, avg(hernia_cond::double) as m_16, stddev_pop(hernia_cond::double) as s_16, avg(hypertension_cond::double) as m_17, stddev_pop(hypertension_cond::double) as s_17, avg(insomnia_cond::double) as m_18, stddev_pop(insomnia_cond::double) as s_18, avg(joint_effusion_cond::double) as m_19, stddev_pop(joint_effusion_cond::double) as s_19, avg(loss_of_smell_cond::double) as m_20, stddev_pop(loss_of_smell_cond::double) as s_20, avg(loss_of_taste_cond::double) as m_21, stddev_pop(loss_of_taste_cond::double) as s_21, avg(migraine_cond::double) as m_22, stddev_pop(migraine_cond::double) as s_22, avg(other_cond::double) as m_23, stddev_pop(other_cond::double) as s_23, avg(age_infant::double) as m_24, stddev_pop(age_infant::double) as s_24, avg(age_toddler::double) as m_25, stddev_pop(age_toddler::double) as s_25, avg(age_adolescent::double) as m_26, stddev_pop(age_adolescent::double) as s_26, avg(age_young_adult::double) as m_27, stddev_pop(age_young_adult::double) as s_27, avg(age_adult::double) as m_28, stddev_pop(age_adult::double) as s_28, avg(age_older_adult::double) as m_29, stddev_pop(age_older_adult::double) as s_29, avg(age_elderly::double) as m_30, stddev_pop(age_elderly::double) as s_30, avg(gender_fem::double) as m_31, stddev_pop(gender_fem::double) as s_31, avg(gender_mal::double) as m_32, stddev_pop(gender_mal::double) as s_32, avg(gender_unk::double) as m_33, stddev_pop(gender_unk::double) as s_33, avg(race_none::double) as m_34, stddev_pop(race_none::double) as s_34, avg(race_mult::double) as m_35, stddev_pop(race_mult::double) as s_35, avg(race_unk::double) as m_36, stddev_pop(race_unk::double) as s_36, avg(race_whi::double) as m_37, stddev_pop(race_whi::double) as s_37, avg(race_his::double) as m_38, stddev_pop(race_his::double) as s_38, avg(race_asi::double) as m_39, stddev_pop(race_asi::double) as s_39, avg(race_bla::double) as m_40, stddev_pop(race_bla::double) as s_40, avg(race_nat::double) as m_41, stddev_pop(race_nat::double) as s_41, avg(race_ind::double) as m_42, stddev_pop(race_ind::double) as s_42, avg(ethnicity_unk::double) as m_43, stddev_pop(ethnicity_unk::double) as s_43, avg(ethnicity_his::double) as m_44, stddev_pop(ethnicity_his::double) as s_44, avg(ethnicity_not_his::double) as m_45, stddev_pop(ethnicity_not_his::double) as s_45, avg(acetaminophen_drug::double) as m_46, stddev_pop(acetaminophen_drug::double) as s_46, avg(ibuprofen_drug::double) as m_47, stddev_pop(ibuprofen_drug::double) as s_47, avg(dexamethasone_drug::double) as m_48, stddev_pop(dexamethasone_drug::double) as s_48, avg(prednisone_drug::double) as m_49, stddev_pop(prednisone_drug::double) as s_49, avg(enoxaparin_drug::double) as m_50, stddev_pop(enoxaparin_drug::double) as s_50, avg(heparin_drug::double) as m_51, stddev_pop(heparin_drug::double) as s_51, avg(azithromycin_drug::double) as m_52, stddev_pop(azithromycin_drug::double) as s_52, avg(amoxicillin_drug::double) as m_53, stddev_pop(amoxicillin_drug::double) as s_53, avg(albuterol_drug::double) as m_54, stddev_pop(albuterol_drug::double) as s_54, avg(fluticasone_drug::double) as m_55, stddev_pop(fluticasone_drug::double) as s_55, avg(metformin_drug::double) as m_56, stddev_pop(metformin_drug::double) as s_56, avg(lisinopril_drug::double) as m_57, stddev_pop(lisinopril_drug::double) as s_57, avg(atorvastatin_drug::double) as m_58, stddev_pop(atorvastatin_drug::double) as s_58, avg(remdesivir_drug::double) as m_59, stddev_pop(remdesivir_drug::double) as s_59, avg(ondansetron_drug::double) as m_60, stddev_pop(ondansetron_drug::double) as s_60, avg(famotidine_drug::double) as m_61, stddev_pop(famotidine_drug::double) as s_61, avg(melatonin_drug::double) as m_62, stddev_pop(melatonin_drug::double) as s_62, avg(cetirizine_drug::double) as m_63, stddev_pop(cetirizine_drug::double) as s_63, avg(other_drug::double) as m_64, stddev_pop(other_drug::double) as s_64 from sp where split = 'train')
  select person_id, split, 'allergic_rhinitis_cond' as feature, case when s_0 is null or s_0 = 0 then 0.0 else (allergic_rhinitis_cond - m_0) / s_0 end as z from sp, mom
  union all
  select person_id, split, 'anemia_cond' as feature, case when s_1 is null or s_1 = 0 then 0.0 else (anemia_cond - m_1) / s_1 end as z from sp, mom
  union all
  select person_id, split, 'anxiety_disorder_cond' as feature, case when s_2 is null or s_2 = 0 then 0.0 else (anxiety_disorder_cond - m_2) / s_2 end as z from sp, mom
  union all
  select person_id, split, 'asthma_cond' as feature, case when s_3 is null or s_3 = 0 then 0.0 else (asthma_cond - m_3) / s_3 end as z from sp, mom
  union all
  select person_id, split, 'atrial_fibrillation_cond' as feature, case when s_4 is null or s_4 = 0 then 0.0 else (atrial_fibrillation_cond - m_4) / s_4 end as z from sp, mom
  union all
  select person_id, split, 'brain_injury_cond' as feature, case when s_5 is null or s_5 = 0 then 0.0 else (brain_injury_cond - m_5) / s_5 end as z from sp, mom
  union all
  select person_id, split, 'chest_pain_cond' as feature, case when s_6 is null or s_6 = 0 then 0.0 else (chest_pain_cond - m_6) / s_6 end as z from sp, mom
  union all
  select person_id, split, 'cough_cond' as feature, case when s_7 is null or s_7 = 0 then 0.0 else (cough_cond - m_7) / s_7 end as z from sp, mom
  union all
  select person_id, split, 'covid_cond' as feature, case when s_8 is null or s_8 = 0 then 0.0 else (covid_cond - m_8) / s_8 end as z from sp, mom
  union all
  select person_id, split, 'deformity_of_foot_cond' as feature, case when s_9 is null or s_9 = 0 then 0.0 else (deformity_of_foot_cond - m_9) / s_9 end as z from sp, mom
  union all
  select person_id, split, 'depressive_disorder_cond' as feature, case when s_10 is null or s_10 = 0 then 0.0 else (depressive_disorder_cond - m_10) / s_10 end as z from sp, mom
  union all
  select person_id, split, 'dizziness_cond' as feature, case when s_11 is null or s_11 = 0 then 0.0 else (dizziness_cond - m_11) / s_11 end as z from sp, mom
  union all
  select person_id, split, 'dyspnea_cond' as feature, case when s_12 is null or s_12 = 0 then 0.0 else (dyspnea_cond - m_12) / s_12 end as z from sp, mom
  union all
  select person_id, split, 'fatigue_cond' as feature, case when s_13 is null or s_13 = 0 then 0.0 else (fatigue_cond - m_13) / s_13 end as z from sp, mom
  union all
  select person_id, split, 'fever_cond' as feature, case when s_14 is null or s_14 = 0 then 0.0 else (fever_cond - m_14) / s_14 end as z from sp, mom
  union all
  select person_id, split, 'headache_cond' as feature, case when s_15 is null or s_15 = 0 then 0.0 else (headache_cond - m_15) / s_15 end as z from sp, mom
  union all
  select person_id, split, 'hernia_cond' as feature, case when s_16 is null or s_16 = 0 then 0.0 else (hernia_cond - m_16) / s_16 end as z from sp, mom
  union all
  select person_id, split, 'hypertension_cond' as feature, case when s_17 is null or s_17 = 0 then 0.0 else (hypertension_cond - m_17) / s_17 end as z from sp, mom
  union all
  select person_id, split, 'insomnia_cond' as feature, case when s_18 is null or s_18 = 0 then 0.0 else (insomnia_cond - m_18) / s_18 end as z from sp, mom
  union all
  select person_id, split, 'joint_effusion_cond' as feature, case when s_19 is null or s_19 = 0 then 0.0 else (joint_effusion_cond - m_19) / s_19 end as z from sp, mom
  union all
  select person_id, split, 'loss_of_smell_cond' as feature, case when s_20 is null or s_20 = 0 then 0.0 else (loss_of_smell_cond - m_20) / s_20 end as z from sp, mom
  union all
  select person_id, split, 'loss_of_taste_cond' as feature, case when s_21 is null or s_21 = 0 then 0.0 else (loss_of_taste_cond - m_21) / s_21 end as z from sp, mom
  union all
  select person_id, split, 'migraine_cond' as feature, case when s_22 is null or s_22 = 0 then 0.0 else (migraine_cond - m_22) / s_22 end as z from sp, mom
  union all
  select person_id, split, 'other_cond' as feature, case when s_23 is null or s_23 = 0 then 0.0 else (other_cond - m_23) / s_23 end as z from sp, mom
  union all
  select person_id, split, 'age_infant' as feature, case when s_24 is null or s_24 = 0 then 0.0 else (age_infant - m_24) / s_24 end as z from sp, mom
  union all
  select person_id, split, 'age_toddler' as feature, case when s_25 is null or s_25 = 0 then 0.0 else (age_toddler - m_25) / s_25 end as z from sp, mom
  union all
  select person_id, split, 'age_adolescent' as feature, case when s_26 is null or s_26 = 0 then 0.0 else (age_adolescent - m_26) / s_26 end as z from sp, mom
  union all
  select person_id, split, 'age_young_adult' as feature, case when s_27 is null or s_27 = 0 then 0.0 else (age_young_adult - m_27) / s_27 end as z from sp, mom
  union all
  select person_id, split, 'age_adult' as feature, case when s_28 is null or s_28 = 0 then 0.0 else (age_adult - m_28) / s_28 end as z from sp, mom
  union all
  select person_id, split, 'age_older_adult' as feature, case when s_29 is null or s_29 = 0 then 0.0 else (age_older_adult - m_29) / s_29 end as z from sp, mom
  union all
  select person_id, split, 'age_elderly' as feature, case when s_30 is null or s_30 = 0 then 0.0 else (age_elderly - m_30) / s_30 end as z from sp, mom
  union all
  select person_id, split, 'gender_fem' as feature, case when s_31 is null or s_31 = 0 then 0.0 else (gender_fem - m_31) / s_31 end as z from sp, mom
  union all
  select person_id, split, 'gender_mal' as feature, case when s_32 is null or s_32 = 0 then 0.0 else (gender_mal - m_32) / s_32 end as z from sp, mom
  union all
  select person_id, split, 'gender_unk' as feature, case when s_33 is null or s_33 = 0 then 0.0 else (gender_unk - m_33) / s_33 end as z from sp, mom
  union all
  select person_id, split, 'race_none' as feature, case when s_34 is null or s_34 = 0 then 0.0 else (race_none - m_34) / s_34 end as z from sp, mom
  union all
  select person_id, split, 'race_mult' as feature, case when s_35 is null or s_35 = 0 then 0.0 else (race_mult - m_35) / s_35 end as z from sp, mom
  union all
  select person_id, split, 'race_unk' as feature, case when s_36 is null or s_36 = 0 then 0.0 else (race_unk - m_36) / s_36 end as z from sp, mom
  union all
  select person_id, split, 'race_whi' as feature, case when s_37 is null or s_37 = 0 then 0.0 else (race_whi - m_37) / s_37 end as z from sp, mom
  union all
  select person_id, split, 'race_his' as feature, case when s_38 is null or s_38 = 0 then 0.0 else (race_his - m_38) / s_38 end as z from sp, mom
  union all
  select person_id, split, 'race_asi' as feature, case when s_39 is null or s_39 = 0 then 0.0 else (race_asi - m_39) / s_39 end as z from sp, mom
  union all
  select person_id, split, 'race_bla' as feature, case when s_40 is null or s_40 = 0 then 0.0 else (race_bla - m_40) / s_40 end as z from sp, mom
  union all
  select person_id, split, 'race_nat' as feature, case when s_41 is null or s_41 = 0 then 0.0 else (race_nat - m_41) / s_41 end as z from sp, mom
  union all
  select person_id, split, 'race_ind' as feature, case when s_42 is null or s_42 = 0 then 0.0 else (race_ind - m_42) / s_42 end as z from sp, mom
  union all
  select person_id, split, 'ethnicity_unk' as feature, case when s_43 is null or s_43 = 0 then 0.0 else (ethnicity_unk - m_43) / s_43 end as z from sp, mom
  union all
  select person_id, split, 'ethnicity_his' as feature, case when s_44 is null or s_44 = 0 then 0.0 else (ethnicity_his - m_44) / s_44 end as z from sp, mom
  union all
  select person_id, split, 'ethnicity_not_his' as feature, case when s_45 is null or s_45 = 0 then 0.0 else (ethnicity_not_his - m_45) / s_45 end as z from sp, mom
  union all
  select person_id, split, 'acetaminophen_drug' as feature, case when s_46 is null or s_46 = 0 then 0.0 else (acetaminophen_drug - m_46) / s_46 end as z from sp, mom
  union all
  select person_id, split, 'ibuprofen_drug' as feature, case when s_47 is null or s_47 = 0 then 0.0 else (ibuprofen_drug - m_47) / s_47 end as z from sp, mom
  union all
  select person_id, split, 'dexamethasone_drug' as feature, case when s_48 is null or s_48 = 0 then 0.0 else (dexamethasone_drug - m_48) / s_48 end as z from sp, mom
  union all
  select person_id, split, 'prednisone_drug' as feature, case when s_49 is null or s_49 = 0 then 0.0 else (prednisone_drug - m_49) / s_49 end as z from sp, mom
  union all
  select person_id, split, 'enoxaparin_drug' as feature, case when s_50 is null or s_50 = 0 then 0.0 else (enoxaparin_drug - m_50) / s_50 end as z from sp, mom
  union all
  select person_id, split, 'heparin_drug' as feature, case when s_51 is null or s_51 = 0 then 0.0 else (heparin_drug - m_51) / s_51 end as z from sp, mom
  union all
  select person_id, split, 'azithromycin_drug' as feature, case when s_52 is null or s_52 = 0 then 0.0 else (azithromycin_drug - m_52) / s_52 end as z from sp, mom
  union all
  select person_id, split, 'amoxicillin_drug' as feature, case when s_53 is null or s_53 = 0 then 0.0 else (amoxicillin_drug - m_53) / s_53 end as z from sp, mom
  union all
  select person_id, split, 'albuterol_drug' as feature, case when s_54 is null or s_54 = 0 then 0.0 else (albuterol_drug - m_54) / s_54 end as z from sp, mom
  union all
  select person_id, split, 'fluticasone_drug' as feature, case when s_55 is null or s_55 = 0 then 0.0 else (fluticasone_drug - m_55) / s_55 end as z from sp, mom
  union all
  select person_id, split, 'metformin_drug' as feature, case when s_56 is null or s_56 = 0 then 0.0 else (metformin_drug - m_56) / s_56 end as z from sp, mom
  union all
  select person_id, split, 'lisinopril_drug' as feature, case when s_57 is null or s_57 = 0 then 0.0 else (lisinopril_drug - m_57) / s_57 end as z from sp, mom
  union all
  select person_id, split, 'atorvastatin_drug' as feature, case when s_58 is null or s_58 = 0 then 0.0 else (atorvastatin_drug - m_58) / s_58 end as z from sp, mom
  union all
  select person_id, split, 'remdesivir_drug' as feature, case when s_59 is null or s_59 = 0 then 0.0 else (remdesivir_drug - m_59) / s_59 end as z from sp, mom
  union all
  select person_id, split, 'ondansetron_drug' as feature, case when s_60 is null or s_60 = 0 then 0.0 else (ondansetron_drug - m_60) / s_60 end as z from sp, mom
  union all
  select person_id, split, 'famotidine_drug' as feature, case when s_61 is null or s_61 = 0 then 0.0 else (famotidine_drug - m_61) / s_61 end as z from sp, mom
  union all
  select person_id, split, 'melatonin_drug' as feature, case when s_62 is null or s_62 = 0 then 0.0 else (melatonin_drug - m_62) / s_62 end as z from sp, mom
  union all
  select person_id, split, 'cetirizine_drug' as feature, case when s_63 is null or s_63 = 0 then 0.0 else (cetirizine_drug - m_63) / s_63 end as z from sp, mom
  union all
  select person_id, split, 'other_drug' as feature, case when s_64 is null or s_64 = 0 then 0.0 else (other_drug - m_64) / s_64 end as z from sp, mom
