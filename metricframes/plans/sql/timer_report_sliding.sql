with period as (select 60 as seconds), ticks as {{ticks}},
used as (select * from {{used}} where kind = 'timer'), seen as {{seen}},
samples as (select *, 1 as weight from seen where t >= tick - 300000000)
select registry_id, metric_name, report_time, count, coalesce(n_samples, 0) as n_recent,
       coalesce(columns(['min', 'max', 'mean', 'stddev',
                         'p50', 'p75', 'p95', 'p98', 'p99', 'p999']),
                0),
       duration_unit
from {{totals}} left join {{distribution}} using (registry_id, kind, metric_name, tick)
