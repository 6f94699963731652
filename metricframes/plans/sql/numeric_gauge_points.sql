select registry_id, 'ClusterMetrics-Gauge' as measurement, 'metric' as tag_key,
       metric_name as tag_value, make_timestamptz(t // 1000 * 1000) as point_time,
       last(coalesce(value_long::double, if(isfinite(value_double), value_double, null))
            order by t, seq) as value
from {{used}}
where kind = 'gauge'
group by all
having value is not null
