-- Rule violation counts of the three clinical event tables.
select 'condition_events' as table_name, 'orphan_person' as rule, (select count(*) from condition_events e where e.person_id not in (select person_id from person))::bigint as failing_rows, (select count(*) from condition_events)::bigint as total_rows
union all
select 'condition_events', 'null_concept_name', (select count(*) from condition_events where condition_concept_name is null)::bigint, (select count(*) from condition_events)::bigint
union all
select 'condition_events', 'null_duration', (select count(*) from condition_events where condition_duration is null)::bigint, (select count(*) from condition_events)::bigint
union all
select 'condition_events', 'negative_duration', (select count(*) from condition_events where condition_duration < 0)::bigint, (select count(*) from condition_events)::bigint
union all
select 'condition_events', 'unmapped_concept', (select count(*) from condition_events where condition_concept_id = '0')::bigint, (select count(*) from condition_events)::bigint
union all
select 'condition_events', 'repeated_row', ((select count(*) from condition_events) - (select count(distinct condition_occurrence_id) from condition_events))::bigint, (select count(*) from condition_events)::bigint
union all
select 'drug_exposure' as table_name, 'orphan_person' as rule, (select count(*) from drug_exposure e where e.person_id not in (select person_id from person))::bigint as failing_rows, (select count(*) from drug_exposure)::bigint as total_rows
union all
select 'drug_exposure', 'null_concept_name', (select count(*) from drug_exposure where drug_concept_name is null)::bigint, (select count(*) from drug_exposure)::bigint
union all
select 'drug_exposure', 'null_duration', (select count(*) from drug_exposure where drug_exposure_duration is null)::bigint, (select count(*) from drug_exposure)::bigint
union all
select 'drug_exposure', 'negative_duration', (select count(*) from drug_exposure where drug_exposure_duration < 0)::bigint, (select count(*) from drug_exposure)::bigint
union all
select 'drug_exposure', 'unmapped_concept', (select count(*) from drug_exposure where drug_concept_id = '0')::bigint, (select count(*) from drug_exposure)::bigint
union all
select 'drug_exposure', 'repeated_row', ((select count(*) from drug_exposure) - (select count(distinct drug_exposure_id) from drug_exposure))::bigint, (select count(*) from drug_exposure)::bigint
union all
select 'observation_events' as table_name, 'orphan_person' as rule, (select count(*) from observation_events e where e.person_id not in (select person_id from person))::bigint as failing_rows, (select count(*) from observation_events)::bigint as total_rows
union all
select 'observation_events', 'null_concept_name', (select count(*) from observation_events where observation_concept_name is null)::bigint, (select count(*) from observation_events)::bigint
union all
select 'observation_events', 'null_duration', (select count(*) from observation_events where observation_period_duration is null)::bigint, (select count(*) from observation_events)::bigint
union all
select 'observation_events', 'negative_duration', (select count(*) from observation_events where observation_period_duration < 0)::bigint, (select count(*) from observation_events)::bigint
union all
select 'observation_events', 'unmapped_concept', (select count(*) from observation_events where observation_concept_id = '0')::bigint, (select count(*) from observation_events)::bigint
union all
select 'observation_events', 'repeated_row', ((select count(*) from observation_events) - (select count(distinct observation_id) from observation_events))::bigint, (select count(*) from observation_events)::bigint
