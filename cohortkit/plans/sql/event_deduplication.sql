-- Each distinct condition record once.
select distinct * from condition_events
