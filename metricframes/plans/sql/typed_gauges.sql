with tasks as (select distinct * from task_runs),
readings as (
  select task_id, 'records_read' as name, records_read as value_long from tasks
  union all by name
  select task_id, 'cpu_share' as name,
         if(isfinite(cpu_share), cpu_share::double, null) as value_double
  from tasks
  union all by name
  select task_id, 'cost_units' as name, cost_units::double as value_double from tasks
  union all by name
  select task_id, 'speculative' as name, speculative as value_bool from tasks
  union all by name
  select task_id, 'outcome' as name, outcome as value_string from tasks
  union all by name
  select task_id, 'spill_bytes' as name, to_json(spill_bytes)::varchar as value_string from tasks
  union all by name
  select task_id, 'peak_memory' as name,
         json_merge_patch('{}', to_json(peak_memory))::varchar as value_string
  from tasks)
select task_id, registry_id, coalesce(finished_at, launched_at) as ts,
       'task.' || name as metric_name, value_long, value_double, value_string, value_bool
from readings join tasks using (task_id)
