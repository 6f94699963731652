with observations as (
  select *, task_id as seq, null::varchar as value_string, null::boolean as value_bool
  from {{task_observations}}),
period as (select 60 as seconds), ticks as {{ticks}}, used as {{used}}
select registry_id, report_time, measurement, metric_name,
       value_long, value_double, value_string, value_bool, count, min, max, mean, stddev,
       p50, p75, p95, p98, p99, p999, mean_rate, m1_rate, m5_rate, m15_rate,
       rate_unit, duration_unit
from {{decayed_report}}
