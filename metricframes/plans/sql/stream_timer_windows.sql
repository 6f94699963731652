with samples as (
  select *, (t // 60000000 + 1) * 60000000 as tick, 1 as weight
  from {{used}}
  where kind = 'timer' and epoch_us(received_at) - t <= 60000000)
select registry_id, metric_name, make_timestamptz(tick) as report_time, n_samples,
       min, max, mean, stddev, p50, p95, p99
from {{distribution}}
