with counts as (
  select short_name, time_bucket(interval 5 minute, ts) as window_start,
         len([k for k in range(60) if value_long > 1000::hugeint << k])::integer as bucket,
         count(*) as n_samples
  from {{used}} join {{short_names}} using (metric_name)
  where kind = 'timer'
  group by all)
select *, sum(n_samples) over (one order by bucket) / sum(n_samples) over one as share_within
from counts
window one as (partition by short_name, window_start)
