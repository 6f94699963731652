with period as (select 10 as seconds),
ticks as (select registry_id, max(tick) as tick from {{ticks}} group by all),
used as {{used}}, seen as {{seen}},
samples as (select *, 1 as weight from seen where kind in ('histogram', 'timer'))
select registry_id, report_time, measurement, metric_name,
       value_long, value_double, value_string, value_bool, count, min, max, mean, stddev,
       p50, p75, p95, p98, p99, p999, mean_rate, m1_rate, m5_rate, m15_rate,
       rate_unit, duration_unit
from {{totals}} left join {{distribution}} using (registry_id, kind, metric_name, tick)
