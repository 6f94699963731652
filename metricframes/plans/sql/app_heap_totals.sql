with readings as (
  select * from {{used}} join registries using (registry_id)
  where kind = 'gauge' and value_long is not null and ends_with(metric_name, '.jvm.heap.used')
    and process_role = 'executor' and app_id is not null),
ticks as (
  select registry_id,
         unnest(range(min(t) // 10000000 + 1,
                      coalesce(epoch_us(stopped_at), max(t) + 10000000) // 10000000 + 1))
           * 10000000 as tick
  from readings
  group by registry_id, stopped_at),
contributions as (
  select app_id, registry_id, tick, last(value_long order by t, seq) as bytes
  from ticks join readings using (registry_id)
  where t < tick
  group by all)
select app_id, make_timestamptz(tick) as report_time, count(*) as n_executors,
       sum(bytes)::bigint as total_bytes, max(bytes) as largest_bytes
from contributions
group by all
