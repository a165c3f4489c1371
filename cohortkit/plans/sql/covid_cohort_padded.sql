-- COVID-19 condition records right-joined to every record patient.
select p.Id, p.BIRTHDATE, p.RACE, p.ETHNICITY, p.GENDER, c.START, c.STOP, c.ENCOUNTER, c.CODE
from (select * from record_conditions where DESCRIPTION = 'COVID-19') c
right join record_patients p on c.PATIENT = p.Id
