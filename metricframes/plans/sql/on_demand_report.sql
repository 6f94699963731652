with requests as (select *, epoch_us(requested_at) as tick from report_requests),
ticks as (select distinct registry_id, tick from requests), used as {{used}}
select request_id, registry_id, report_time, measurement, metric_name,
       value_long, value_double, value_string, value_bool, count, min, max, mean, stddev,
       p50, p75, p95, p98, p99, p999, mean_rate, m1_rate, m5_rate, m15_rate,
       rate_unit, duration_unit
from {{decayed_report}} join requests using (registry_id, tick)
