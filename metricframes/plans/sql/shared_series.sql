with writes as (
  select *, count(distinct registry_id)
              over (partition by measurement, metric_name, epoch_us(point_time) // 60000000) as n
  from (select distinct measurement, metric_name, registry_id, point_time from {{series_points}}))
select measurement, metric_name, count(distinct registry_id) as n_registries, count(*) as n_points,
       count(*) - count(distinct point_time) as n_overwritten,
       count(distinct epoch_us(point_time) // 60000000) filter (n > 1) as n_mixed_minutes
from writes
group by all
having n_registries > 1
