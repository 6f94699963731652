-- The task log as observations of all five kinds.
with tasks as (select distinct * from task_runs),
finished as (select *, finished_at as ts from tasks where finished_at is not null)
select task_id, registry_id, launched_at as ts, 'counter' as kind, 'tasks.launched' as metric_name,
       1::bigint as value_long, null::double as value_double
from tasks
union all
select task_id, registry_id, ts, 'timer', 'tasks.duration',
       (epoch_us(ts) - epoch_us(launched_at)) * 1000, null
from finished where ts >= launched_at
union all
select task_id, registry_id, ts, 'histogram', 'tasks.recordsRead', records_read, null
from finished where records_read is not null
union all
select task_id, registry_id, ts, 'meter', 'tasks.outcome.' || coalesce(outcome, 'unknown'), 1, null
from finished
union all
select task_id, registry_id, ts, 'gauge', 'tasks.cpuShare', null,
       if(isfinite(cpu_share), cpu_share::double, null)
from finished
