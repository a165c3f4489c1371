-- Observation records right-joined to every record patient, renamed, TYPE dropped.
select p.Id as PATIENT, o.DATE as OBS_DATE, o.CODE as OBS_CODE, o.DESCRIPTION as OBS_DESC,
  o.VALUE as OBS_VALUE, o.UNITS as OBS_UNITS
from record_observations o right join record_patients p on o.PATIENT = p.Id
