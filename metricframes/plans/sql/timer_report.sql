with period as (select 10 as seconds), ticks as {{ticks}},
used as (select * from {{used}} where kind = 'timer')
select registry_id, metric_name, report_time, count, min, max, mean, stddev,
       p50, p75, p95, p98, p99, p999, mean_rate, m1_rate, m5_rate, m15_rate,
       rate_unit, duration_unit
from {{decayed_report}}
