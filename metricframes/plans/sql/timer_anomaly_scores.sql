with minutes as (
  select registry_id, metric_name, time_bucket(interval 1 minute, ts) as minute_start,
         list_sort(list(value_long))[count(*) // 2 + 1] as median_nanos
  from {{used}}
  where kind = 'timer'
  group by all),
based as (
  select * from minutes natural join (
    select registry_id, metric_name,
           list_sort(list(median_nanos))[count(*) // 2 + 1] as baseline_nanos
    from minutes group by all having count(*) >= 8)),
spreads as (
  select registry_id, metric_name,
         list_sort(list(abs(median_nanos - baseline_nanos)))[count(*) // 2 + 1] as spread_nanos
  from based
  group by all)
select *, (median_nanos - baseline_nanos) / nullif(spread_nanos, 0) as score,
       coalesce(score > 5, false) as is_anomaly
from based natural join spreads
