select seq, registry_id, ts, kind, metric_name, value_long, value_double, value_string, value_bool,
       rule_id
from observations left join {{rule_decisions}} using (kind, metric_name)
where kind is not null and metric_name is not null and verdict is distinct from 'deny'
