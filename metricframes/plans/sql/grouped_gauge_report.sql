with period as (select 10 as seconds), ticks as {{ticks}},
used as (select * from {{used}} where kind = 'gauge'), seen as {{seen}},
winners as (
  select * from {{totals}} join {{split_names}} using (metric_name)
  qualify metric_name
    = max(metric_name) over (partition by registry_id, tick, group_name, field_key))
select registry_id, report_time, 'SparkMetrics' as measurement, group_name, field_key,
       value_long, value_double, value_string, value_bool
from winners
where value_long is not null or value_double is not null
   or value_string is not null or value_bool is not null
