with sent as (
  select *, count(distinct point_id) over (partition by registry_id, point_time) as report_size
  from metric_points join {{entries}} using (point_id)
  where measurement is not null and point_time is not null and field_key <> ''
    and (measurement not in ('SparkMetrics', 'SparkMetrics-Gauge')
         or coalesce(isfinite(value_double), true))),
spoilt as (
  select distinct registry_id, point_time, report_size, measurement,
         regexp_replace(coalesce(tags['metricsTag'], ''), '^app-[^.]*\.[^.]*\.', '') as short_name
  from sent
  where not isfinite(value_double))
select measurement, short_name, count(*) as n_reports, count(distinct registry_id) as n_registries,
       sum(report_size)::bigint as n_points_lost, max(point_time) as last_time
from spoilt
group by all
