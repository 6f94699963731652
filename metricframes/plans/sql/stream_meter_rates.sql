with seen as (
  select *, (max(t) over series // 5000000 + 1) * 5000000 as tick,
         min(t) over series // 5000000 as first_slot
  from {{used}}
  where kind = 'meter'
  window series as (partition by registry_id, metric_name))
select registry_id, metric_name, report_time as as_of, count, mean_rate, m1_rate, m5_rate, m15_rate
from {{totals}}
