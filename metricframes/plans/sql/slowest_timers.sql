with hours as (
  select time_bucket(interval 1 hour, ts) as hour_start, registry_id, metric_name,
         count(*) as n_samples, list_sort(list(value_long))[count(*) * 99 // 100 + 1] / 1e6 as p99
  from {{used}}
  where kind = 'timer'
  group by all)
select hour_start,
       row_number() over (partition by hour_start order by p99 desc, registry_id, metric_name)::int
         as position,
       registry_id, metric_name, n_samples, p99
from hours
where n_samples >= 20
qualify position <= 10
