-- Per code and unit of numeric observations (identical rows once): parsed, unparsed and null counts, mean, min, max.
with r as (
  select distinct * from record_observations where TYPE = 'numeric'
),
v as (
  select CODE, UNITS, VALUE,
    case when regexp_matches(trim(VALUE), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') then trim(VALUE)::double end as x
  from r
)
select CODE, UNITS, count(x) as "values",
  count(*) filter (where VALUE is not null and x is null) as unparsed,
  count(*) filter (where VALUE is null) as nulls,
  avg(x) as mean, min(x) as min, max(x) as max
from v group by CODE, UNITS
