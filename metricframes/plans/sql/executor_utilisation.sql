with lives as (
  select registry_id, app_id, epoch_us(started_at) as born,
         greatest(epoch_us(coalesce(stopped_at, last_heard)), born) as died
  from registries
  left join (select registry_id, max(greatest(launched_at, finished_at)) as last_heard
             from task_runs group by all) using (registry_id)
  where process_role = 'executor'),
parts as (
  select distinct task_id, registry_id, greatest(epoch_us(launched_at), born) as began,
         least(epoch_us(finished_at), died) as ended
  from task_runs join lives using (registry_id)
  where began < ended),
moments as (
  select registry_id, unnest([born, died]) as t from lives
  union select registry_id, unnest([began, ended]) from parts),
stretches as (
  select registry_id, lead(t, 1, t) over (partition by registry_id order by t) - t as micros,
         (select count(*) from parts p
          where p.registry_id = m.registry_id and began <= t and t < ended) as running
  from moments m),
levels as (
  select registry_id, max(running) as peak_tasks,
         sum(if(running > 0, micros, 0)) / 1e6 as busy_seconds,
         max(if(running = 0, micros, 0)) / 1e6 as longest_idle_seconds
  from stretches group by all),
counts as (
  select registry_id, count(*) as n, sum(ended - began) as micros from parts group by all)
select registry_id, app_id, coalesce(n, 0) as n_tasks, peak_tasks,
       coalesce(micros, 0) / 1e6 as task_seconds, (died - born) / 1e6 as life_seconds,
       busy_seconds, longest_idle_seconds, busy_seconds / nullif(life_seconds, 0) as utilisation
from lives join levels using (registry_id) left join counts using (registry_id)
