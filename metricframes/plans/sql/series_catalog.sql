with timed as (
  select *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 as delay,
         (epoch_us(ts) - epoch_us(lag(ts) over series)) / 1e6 as pause,
         max(ts) over (partition by registry_id) as latest
  from (select distinct * from observations)
  where ts is not null and metric_name is not null
    and kind in ('gauge', 'counter', 'histogram', 'meter', 'timer')
  window series as (partition by registry_id, kind, metric_name order by ts))
select registry_id, kind, metric_name, count(*) as n_rows, min(ts) as first_ts, max(ts) as last_ts,
       max(pause) as longest_pause_seconds,
       (epoch_us(max(latest)) - epoch_us(max(ts))) / 1e6 as idle_seconds,
       max(delay) as max_delay_seconds, count(*) filter (delay > 10) as n_late
from timed
group by all
