-- As long as nothing fails, no point is sent twice.
select measurement, coalesce(metric_name, '') as metric_name,
       count(distinct point_time) as n_times, min(point_time) as first_time,
       max(point_time) as last_time, count(distinct point_id) as n_received
from {{writable_fields}}
group by all
