-- Outcome after four weeks and any-time outcome flag per labelled person.
select person_id, pasc_code_after_four_weeks,
  case when pasc_code_after_four_weeks = 1 or pasc_code_prior_four_weeks = 1 then 1 else 0 end as pasc_any
from person_outcome
