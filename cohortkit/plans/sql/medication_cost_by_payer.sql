-- Per payer (identical rows once): records, total cost, covered amount, coverage share, share of all cost.
with r as (select distinct * from record_medications),
p as (
  select PAYER, count(*) as records, sum(TOTALCOST) as total_cost, sum(PAYER_COVERAGE) as covered
  from r group by PAYER
)
select PAYER, records, total_cost, covered,
  covered / nullif(total_cost, 0) as coverage_share,
  total_cost / nullif(sum(total_cost) over (), 0) as cost_share
from p
