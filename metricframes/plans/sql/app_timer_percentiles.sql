with pooled as (
  select app_id, short_name, time_bucket(interval 1 minute, ts) as minute_start,
         count(*) as n_samples, count(distinct registry_id) as n_registries,
         avg(value_long) / 1e6 as mean, list_sort(list(value_long / 1e6)) as sorted
  from {{used}} join registries using (registry_id) join {{short_names}} using (metric_name)
  where kind = 'timer' and app_id is not null
  group by all)
select * exclude (sorted), sorted[-1] as max, sorted[n_samples * 50 // 100 + 1] as p50,
       sorted[n_samples * 95 // 100 + 1] as p95, sorted[n_samples * 99 // 100 + 1] as p99
from pooled
