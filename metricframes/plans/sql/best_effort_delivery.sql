select registry_id, point_time, count(distinct point_id) as n_points,
       if(bool_or(not isfinite(value_double)), 'discarded', 'written') as status,
       if(status = 'discarded', 'Refused: a field is NaN or infinite', null) as error
from {{entries}} join metric_points using (point_id)
where point_time is not null and measurement is not null and field_key <> ''
  and (measurement not in ('SparkMetrics-Gauge', 'SparkMetrics')
       or coalesce(isfinite(value_double), true))
group by registry_id, point_time
