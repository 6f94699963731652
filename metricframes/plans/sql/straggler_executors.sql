with medians as (
  select registry_id, app_id, node_name, count(*) as n_samples,
         list_sort(list(value_long))[count(*) // 2 + 1] / 1e6 as median_ms
  from {{used}} join registries using (registry_id)
  where kind = 'timer' and ends_with(metric_name, '.task.runTime')
    and process_role = 'executor' and app_id is not null
  group by all
  having count(*) >= 5),
apps as (
  select app_id, list_sort(list(median_ms))[count(*) // 2 + 1] as app_median_ms
  from medians
  group by all
  having count(*) >= 3)
select medians.*, app_median_ms, median_ms > 2 * app_median_ms as is_straggler
from medians join apps using (app_id)
