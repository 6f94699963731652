with held as (
  select registry_id, metric_name, t as since,
         lead(t) over (partition by registry_id, metric_name order by t, seq) as until,
         coalesce(value_long::double, if(isfinite(value_double), value_double, null)) as number
  from {{used}}
  where kind = 'gauge'),
pieces as (
  select *, least(until, minute + 60000000) - greatest(since, minute) as micros
  from (select *, unnest(range(since // 60000000 * 60000000, until, 60000000)) as minute from held))
select registry_id, metric_name, make_timestamptz(minute) as minute_start,
       sum(micros) / 1e6 as covered_seconds, sum(number * micros) / sum(micros) as mean
from pieces
where number is not null and micros > 0
group by all
