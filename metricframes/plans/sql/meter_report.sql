with period as (select 10 as seconds), ticks as {{ticks}},
used as (select * from {{used}} where kind = 'meter'), seen as {{seen}}
select registry_id, metric_name, report_time, count, mean_rate, m1_rate, m5_rate, m15_rate,
       rate_unit
from {{totals}}
