select seq, registry_id, ts, metric_name, value_long,
       if(isfinite(o.value_double), o.value_double, null) as value_double, value_string, value_bool,
       coalesce(not isfinite(o.value_double), false) as was_replaced
from observations o
where kind = 'gauge'
