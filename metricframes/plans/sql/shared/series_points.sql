-- The points that belong to a series.
select *, tags['metricsTag'] as metric_name, epoch_us(point_time) // 300000000 as five_minutes
from metric_points
where measurement is not null and point_time is not null and tags['metricsTag'] is not null
