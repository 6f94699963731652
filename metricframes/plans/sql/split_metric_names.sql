select registry_id, metric_name, group_name, field_key,
       rank() over (partition by registry_id, group_name, field_key order by metric_name desc) > 1
         as shadowed
from (select distinct registry_id, metric_name from observations where kind = 'gauge')
join {{split_names}} using (metric_name)
