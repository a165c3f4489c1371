-- Labelled training persons without condition records or without drug records.
with labelled as (
  select p.person_id from person p join person_outcome o using (person_id) where p.cohort = 'train'
),
flags as (
  select l.person_id,
    exists (select 1 from condition_events c where c.person_id = l.person_id) as has_conditions,
    exists (select 1 from drug_exposure d where d.person_id = l.person_id) as has_drugs
  from labelled l
)
select * from flags where not (has_conditions and has_drugs)
