-- Equal-width histogram (20 bins) of the score change per subject, empty bins included.
with long as (
  select 'math' as subject, loss_pct_math::double as v from district_periods where loss_pct_math is not null
  union all
  select 'reading' as subject, loss_pct_reading::double as v from district_periods where loss_pct_reading is not null
  union all
  select 'all' as subject, loss_pct_all::double as v from district_periods where loss_pct_all is not null
),
st as (select subject, min(v) as lo, max(v) as hi from long group by subject),
b as (
  select l.subject,
    case when st.hi = st.lo then 0 else least(floor((l.v - st.lo) / ((st.hi - st.lo) / 20.0))::int, 19) end as bin
  from long l join st using (subject)
),
c as (select subject, bin, count(*) as districts from b group by all),
grid as (select subject, lo, hi, unnest(range(0, 20)) as bin from st)
select g.subject, g.bin::int as bin, g.lo + g.bin * ((g.hi - g.lo) / 20.0) as bin_low,
  g.lo + (g.bin + 1) * ((g.hi - g.lo) / 20.0) as bin_high, coalesce(c.districts, 0)::bigint as districts
from grid g left join c on g.subject = c.subject and g.bin = c.bin
