with readings as (
  select registry_id, value_long as y, (t - max(t) over (partition by registry_id)) / 1e6 as x
  from {{used}}
  where kind = 'gauge' and value_long is not null
    and ends_with('.' || metric_name, '.jvm.heap.used'))
select registry_id, count(*) as n_readings, regr_slope(y, x) as bytes_per_second,
       regr_intercept(y, x) as fitted_last_bytes,
       if(min(y) = max(y), null, regr_r2(y, x)) as r_squared
from readings
group by all
having count(*) >= 10 and min(x) < 0
