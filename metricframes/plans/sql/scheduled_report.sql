select registry_id, database_name, report_time, measurement, metric_name,
       value_long, value_double, value_string, value_bool, count, n_fields
from {{scheduled_totals}}
