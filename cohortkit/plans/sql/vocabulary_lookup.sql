-- Vocabulary name, domain and class for every condition record, with a name agreement flag.
select e.condition_occurrence_id, e.condition_concept_id, c.concept_name as vocabulary_name, c.domain_id, c.concept_class_id,
  case when e.condition_concept_name is not null and c.concept_name is not null
       then e.condition_concept_name = c.concept_name end as name_matches
from condition_events e left join concept c on e.condition_concept_id = c.concept_id
