with ticks as (select registry_id, epoch_us(report_time) as tick from {{discarded}}),
used as {{used}}, seen as {{seen}}
select registry_id, make_timestamptz(tick) as report_time, measurement, metric_name,
       value_long, value_double, value_string, value_bool, count, n_fields
from {{totals}}
