-- Per series and report, the ten fields of the weighted `samples`; timers in milliseconds.
with ranked as (
  select registry_id, kind, metric_name, tick, weight,
         value_long / if(kind = 'timer', 1e6, 1) as value,
         sum(weight) over (report order by value_long) * 1000 as passed,
         sum(weight) over report as total,
         sum(weight::hugeint * value_long) over report / sum(weight) over report
           / if(kind = 'timer', 1e6, 1) as centre
  from samples
  window report as (partition by registry_id, kind, metric_name, tick))
select registry_id, kind, metric_name, tick, count(*) as n_samples,
       min(value) as min, max(value) as max, min(centre) as mean,
       if(min(value) = max(value), 0, sqrt(sum(weight * (value - centre) ** 2) / sum(weight)))
         as stddev,
       min(value) filter (passed > 500 * total) as p50,
       min(value) filter (passed > 750 * total) as p75,
       min(value) filter (passed > 950 * total) as p95,
       min(value) filter (passed > 980 * total) as p98,
       min(value) filter (passed > 990 * total) as p99,
       min(value) filter (passed > 999 * total) as p999
from ranked
group by all
