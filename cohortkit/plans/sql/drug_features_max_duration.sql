-- Longest matching drug exposure per person and drug set (0 when none).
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
