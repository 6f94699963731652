with runs as (
  select app_name, app_id, min(started_at) as run_start from registries group by all),
latencies as (
  select app_name, app_id, short_name, count(*) as n_samples,
         list_sort(list(value_long))[count(*) * 95 // 100 + 1] / 1e6 as p95
  from {{used}} join registries using (registry_id) join {{short_names}} using (metric_name)
  where kind = 'timer'
  group by all)
select latencies.*, lag(app_id) over history as previous_app_id,
       lag(p95) over history as previous_p95, p95 / nullif(lag(p95) over history, 0) as ratio
from latencies join runs using (app_name, app_id)
window history as (partition by app_name, short_name order by run_start, app_id)
