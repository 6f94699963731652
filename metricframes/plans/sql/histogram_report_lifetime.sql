with period as (select 900 as seconds), ticks as {{ticks}},
used as (select * from {{used}} where kind = 'histogram'), seen as {{seen}},
samples as (select *, 1 as weight from seen)
select registry_id, metric_name, make_timestamptz(tick) as report_time, n_samples as count,
       min::bigint as min, max::bigint as max, mean, stddev, p50, p75, p95, p98, p99, p999
from {{distribution}}
