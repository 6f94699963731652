with numbers as (
  select *, coalesce(value_long::double, value_double) as number
  from {{series_points}} join {{entries}} using (point_id)
  where field_key <> '' and (value_long is not null or isfinite(value_double))
  qualify row_number() over (partition by registry_id, measurement, metric_name, field_key,
                                          point_time
                             order by point_id desc, type_rank) = 1)
select registry_id, measurement, metric_name, field_key,
       make_timestamptz(five_minutes * 300000000) as window_start, count(*) as n_values,
       min(number) as min, max(number) as max, avg(number) as mean,
       arg_max(number, point_time) as last_value
from numbers
group by all
