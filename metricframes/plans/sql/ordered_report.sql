with ranked as (
  select point_id, registry_id, point_time, measurement, tags['metricsTag'] as metric_name,
         list_position(['SparkMetrics-Gauge', 'SparkMetrics-Counter', 'SparkMetrics-Histogram',
                        'SparkMetrics-Meter', 'SparkMetrics-Timer'], measurement) as kind_rank
  from metric_points)
select * exclude (kind_rank),
       row_number() over (report order by kind_rank, metric_name nulls last, point_id) as position,
       count(*) over report as report_size
from ranked
where point_time is not null and kind_rank is not null
window report as (partition by registry_id, point_time)
