with steps as (
  select registry_id,
         lag(point_time) over (partition by registry_id order by point_time) as gap_start,
         point_time as gap_end
  from (select distinct registry_id, point_time from metric_points where point_time is not null)),
measured as (
  select *, (epoch_us(gap_end) - epoch_us(gap_start))::hugeint * 1000 as nanos from steps)
select registry_id, gap_start, gap_end, period_nanos / 1e9 as period_seconds,
       ((2 * nanos + period_nanos) // (2 * period_nanos) - 1)::bigint as n_missing
from measured join {{sinks}} using (registry_id)
where period_nanos >= 1000000000 and 2 * nanos > 3 * period_nanos
