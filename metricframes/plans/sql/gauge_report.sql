with period as (select 10 as seconds), ticks as {{ticks}},
readings as (
  select * from {{used}} where kind = 'gauge'
  qualify seq = max(seq) over (partition by registry_id, metric_name, t))
select r.registry_id, metric_name, make_timestamptz(tick) as report_time, value_long,
       if(isfinite(value_double), value_double, null) as value_double, value_string, value_bool
from ticks
join (select distinct registry_id, metric_name as name from readings) names using (registry_id)
asof join readings r on r.registry_id = names.registry_id and metric_name = name and t < tick
