-- Each reading under 0.8 ends a stretch, and a stretch holds at most one alert.
with stretches as (
  select *, count(*) filter (value_double < 0.8)
              over (partition by registry_id, metric_name order by t desc, seq desc) as stretch
  from {{used_on_time}}
  where kind = 'gauge' and isfinite(value_double) and ends_with(metric_name, '.jvm.cpu.load')),
alerting as (
  select * from stretches
  qualify max(value_double)
            over (partition by registry_id, metric_name, stretch order by t, seq) > 0.9)
select registry_id, metric_name, first(seq order by t, seq) as opened_seq, min(ts) as opened_at,
       max(ts) filter (value_double < 0.8) as closed_at,
       count(*) filter (value_double >= 0.8) as n_readings, max(value_double) as peak
from alerting
group by registry_id, metric_name, stretch
