-- 0/1 per person and drug set: any matching drug exposure.
with sets as (
  select distinct concept_name as match_value, set_name from concept_set
  where domain_id = 'Drug' and concept_name is not null
),
tagged as (
  select e.person_id, 1 as v,
    case when s.set_name is not null then s.set_name when e.drug_concept_name is not null then 'other_drug' end as set_name
  from drug_exposure e left join sets s on e.drug_concept_name = s.match_value
)
select person_id,
  max(case when set_name = 'acetaminophen_drug' then 1 else 0 end)::int as acetaminophen_drug,
  max(case when set_name = 'ibuprofen_drug' then 1 else 0 end)::int as ibuprofen_drug,
  max(case when set_name = 'dexamethasone_drug' then 1 else 0 end)::int as dexamethasone_drug,
  max(case when set_name = 'prednisone_drug' then 1 else 0 end)::int as prednisone_drug,
  max(case when set_name = 'enoxaparin_drug' then 1 else 0 end)::int as enoxaparin_drug,
  max(case when set_name = 'heparin_drug' then 1 else 0 end)::int as heparin_drug,
  max(case when set_name = 'azithromycin_drug' then 1 else 0 end)::int as azithromycin_drug,
  max(case when set_name = 'amoxicillin_drug' then 1 else 0 end)::int as amoxicillin_drug,
  max(case when set_name = 'albuterol_drug' then 1 else 0 end)::int as albuterol_drug,
  max(case when set_name = 'fluticasone_drug' then 1 else 0 end)::int as fluticasone_drug,
  max(case when set_name = 'metformin_drug' then 1 else 0 end)::int as metformin_drug,
  max(case when set_name = 'lisinopril_drug' then 1 else 0 end)::int as lisinopril_drug,
  max(case when set_name = 'atorvastatin_drug' then 1 else 0 end)::int as atorvastatin_drug,
  max(case when set_name = 'remdesivir_drug' then 1 else 0 end)::int as remdesivir_drug,
  max(case when set_name = 'ondansetron_drug' then 1 else 0 end)::int as ondansetron_drug,
  max(case when set_name = 'famotidine_drug' then 1 else 0 end)::int as famotidine_drug,
  max(case when set_name = 'melatonin_drug' then 1 else 0 end)::int as melatonin_drug,
  max(case when set_name = 'cetirizine_drug' then 1 else 0 end)::int as cetirizine_drug,
  max(case when set_name = 'other_drug' then 1 else 0 end)::int as other_drug
from tagged group by person_id
