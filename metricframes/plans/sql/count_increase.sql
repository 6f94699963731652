with counts as (
  select registry_id, measurement, metric_name, point_time,
         arg_max(long_fields['count'], point_id) as count
  from {{series_points}}
  where long_fields['count'] is not null
  group by all),
steps as (
  select *, count - lag(count) over series as change,
         (epoch_us(point_time) - epoch_us(lag(point_time) over series)) / 1e6 as seconds,
         count < lag(count) over series and not ends_with(measurement, '-Counter') as restarted
  from counts
  window series as (partition by registry_id, measurement, metric_name order by point_time))
select registry_id, measurement, metric_name, point_time, count,
       if(restarted, count, change) as increase, seconds, increase / seconds as rate, restarted
from steps
where change is not null
