with gauges as (select * from {{used}} where kind = 'gauge' and value_long is not null),
shares as (
  select u.registry_id, u.ts, u.value_long / last(l.value_long order by l.t, l.seq) as share
  from gauges u join gauges l on l.registry_id = u.registry_id and l.t <= u.t
  where ends_with(u.metric_name, '.jvm.heap.used') and ends_with(l.metric_name, '.jvm.heap.max')
  group by u.registry_id, u.seq, u.ts, u.value_long
  having last(l.value_long order by l.t, l.seq) > 0)
select registry_id, app_name, count(*) as n_readings, avg(share) as mean_share,
       max(share) as peak_share, first(ts order by share desc, ts) as peak_ts,
       count(*) filter (share > 0.9) as n_tight
from shares left join registries using (registry_id)
group by all
