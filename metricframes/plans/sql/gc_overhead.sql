with steps as (
  select *, lag(value_long) over series as before, t - lag(t) over series as micros
  from {{used}} join registries using (registry_id)
  where kind = 'gauge' and value_long >= 0 and ends_with(metric_name, '.jvm.gc.time')
    and app_id is not null
  window series as (partition by registry_id, metric_name order by t, seq))
select app_id, count(*) filter (before is null) as n_series,
       count(*) filter (value_long < before) as n_restarts,
       coalesce(sum(if(value_long < before, value_long, value_long - before)), 0)::bigint as gc_ms,
       coalesce(sum(micros), 0) / 1e3 as observed_ms, gc_ms / nullif(observed_ms, 0) as gc_share
from steps
group by app_id
