with period as (select 10 as seconds),
series as (
  select registry_id, kind, metric_name, min(epoch_us(ts)) as since
  from observations
  where metric_name is not null and kind in ('gauge', 'counter', 'histogram', 'meter', 'timer')
  group by all),
points as (
  select tick, tick = min(tick) over one as is_first, tick = max(tick) over one as is_last
  from series join {{ticks}} using (registry_id)
  where since < tick
  window one as (partition by registry_id, kind, metric_name)),
per_tick as (
  select tick // 3600000000 as hour, tick, count(*) as live, count(*) filter (is_first) as new,
         count(*) filter (is_last) as retired
  from points
  group by all)
select make_timestamptz(hour * 3600000000) as hour_start, sum(live)::bigint as n_points,
       max(live) as peak_live, sum(new)::bigint as n_new, sum(retired)::bigint as n_retired,
       (sum(sum(new)) over (order by hour))::bigint as n_ever
from per_tick
group by hour
