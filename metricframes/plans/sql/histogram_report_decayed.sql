with period as (select 10 as seconds), ticks as {{ticks}},
used as (select * from {{used}} where kind = 'histogram')
select registry_id, metric_name, report_time, count, min::bigint as min, max::bigint as max,
       mean, stddev, p50, p75, p95, p98, p99, p999
from {{decayed_report}}
