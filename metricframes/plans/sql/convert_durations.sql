with timers as (
  select point_id, long_fields['count'] as count, string_fields['duration_unit'] as label,
         double_fields['min'] as min, double_fields['max'] as max, double_fields['mean'] as mean,
         double_fields['stddev'] as stddev, double_fields['p50'] as p50,
         double_fields['p75'] as p75, double_fields['p95'] as p95, double_fields['p98'] as p98,
         double_fields['p99'] as p99, double_fields['p999'] as p999
  from metric_points
  where measurement = 'SparkMetrics-Timer')
select point_id, count,
       columns(* exclude (point_id, count, label, factor)) * coalesce(factor, 1),
       if(factor is null, label, 'seconds') as duration_unit, factor is not null as converted
from timers
left join (values ('nanoseconds', 1e-9), ('microseconds', 1e-6), ('milliseconds', 1e-3),
                  ('seconds', 1), ('minutes', 60), ('hours', 3600), ('days', 86400))
  units(label, factor) using (label)
