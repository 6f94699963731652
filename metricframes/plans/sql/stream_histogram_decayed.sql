with used as (select * from {{used_on_time}} where kind = 'histogram'),
active as (
  select distinct registry_id, metric_name, (t // 10000000 + 1) * 10000000 as tick from used),
ticks as (select distinct registry_id, tick from active)
select registry_id, metric_name, report_time, count, min::bigint as min, max::bigint as max,
       mean, stddev, p50, p75, p95, p98, p99, p999
from {{decayed_report}} join active using (registry_id, metric_name, tick)
