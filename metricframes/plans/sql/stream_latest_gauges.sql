select registry_id, metric_name, ts, seq, value_long,
       if(isfinite(value_double), value_double, null) as value_double, value_string, value_bool
from {{used}}
where kind = 'gauge'
qualify row_number() over (partition by registry_id, metric_name order by t desc, seq desc) = 1
