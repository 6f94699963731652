with period as (select 60 as seconds),
ticks as (select registry_id, max(tick) as tick from {{ticks}} group by all),
used as (
  select u.* from {{used}} u left join {{rule_decisions}} using (kind, metric_name)
  where verdict is distinct from 'deny'),
seen as {{seen}},
samples as (select *, 1 as weight from seen where kind in ('histogram', 'timer'))
select registry_id, report_time, measurement, metric_name, count,
       max / if(kind = 'timer', 1000, 1) as max, mean / if(kind = 'timer', 1000, 1) as mean,
       mean_rate * 60 as mean_rate, replace(rate_unit, 'second', 'minute') as rate_unit,
       if(kind = 'timer', 'seconds', null) as duration_unit
from {{totals}} left join {{distribution}} using (registry_id, kind, metric_name, tick)
