with marked as (
  select *, row_number() over series = 1
            or value_string is distinct from lag(value_string) over series as begins
  from {{used}}
  where kind = 'gauge' and ends_with(metric_name, '.lifecycle.state')
  window series as (partition by registry_id, metric_name order by t, seq)),
spells as (
  select registry_id, metric_name, spell_no, value_string as state, min(ts) as began_at,
         count(*) as n_readings
  from (select *, count(*) filter (begins)
                    over (partition by registry_id, metric_name order by t, seq) as spell_no
        from marked)
  group by all)
select * exclude (n_readings),
       lead(began_at) over (partition by registry_id, metric_name order by spell_no) as ended_at,
       (epoch_us(ended_at) - epoch_us(began_at)) / 1e6 as seconds, n_readings
from spells
