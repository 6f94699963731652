with present as (
  select point_id, list(field_type || ' ' || field_key) as fields,
         bool_or(field_key = 'value') as has_value,
         bool_or(not isfinite(value_double)) as non_finite
  from {{entries}}
  where field_key <> ''
  group by all),
sets as (
  select ['double mean', 'double stddev', 'double p50', 'double p75', 'double p95', 'double p98',
          'double p99', 'double p999'] as spread,
         ['double mean_rate', 'double m1_rate', 'double m5_rate', 'double m15_rate',
          'string rate_unit'] as rates),
needs as (
  select unnest([
    {'measurement': 'SparkMetrics', 'needed': []},
    {'measurement': 'SparkMetrics-Gauge', 'needed': []},
    {'measurement': 'SparkMetrics-Counter', 'needed': ['long count']},
    {'measurement': 'SparkMetrics-Histogram',
     'needed': ['long count', 'long min', 'long max'] || spread},
    {'measurement': 'SparkMetrics-Meter', 'needed': ['long count'] || rates},
    {'measurement': 'SparkMetrics-Timer',
     'needed': ['long count', 'double min', 'double max', 'string duration_unit']
               || spread || rates}
    ], max_depth := 2)
  from sets)
select point_id,
       case when point_time is null then 'no_time'
            when needed is null then 'unknown_measurement'
            when coalesce(tags['metricsTag'], '') = '' then 'no_name'
            when fields is null or not list_has_all(fields, needed)
              or (measurement = 'SparkMetrics-Gauge' and not has_value) then 'missing_field'
            when non_finite then 'non_finite'
            else 'ok' end as verdict
from metric_points left join present using (point_id) left join needs using (measurement)
