with labels as (
  select subject || unit as label, subject || 'minute' as new_label, factor::double as factor
  from (values ('events/'), ('calls/')) subjects(subject),
       (values ('nanosecond', 6e10), ('microsecond', 6e7), ('millisecond', 6e4), ('second', 60),
               ('minute', 1), ('hour', 1 / 60), ('day', 1 / 1440)) units(unit, factor))
select point_id, long_fields['count'] as count,
       double_fields['mean_rate'] * coalesce(factor, 1) as mean_rate,
       double_fields['m1_rate'] * coalesce(factor, 1) as m1_rate,
       double_fields['m5_rate'] * coalesce(factor, 1) as m5_rate,
       double_fields['m15_rate'] * coalesce(factor, 1) as m15_rate,
       coalesce(new_label, string_fields['rate_unit']) as rate_unit,
       factor is not null as converted
from metric_points left join labels on label = string_fields['rate_unit']
where measurement in ('SparkMetrics-Meter', 'SparkMetrics-Timer')
