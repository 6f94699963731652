with reports as (
  select p.registry_id, p.point_time, count(distinct point_id) as n_points, count(*) as n_fields
  from {{writable_fields}} f join metric_points p using (point_id)
  group by all),
judged as (
  select *,
         case when prop_host = 'tsdb-c.metrics.example'
                then 'ConnectionError: no answer from ' || url
              when minute(point_time at time zone 'UTC') = 0
                then 'Refused: ' || url || ' is down for its hourly maintenance' end as error
  from reports left join {{sinks}} using (registry_id))
select registry_id, point_time, url, if(url is null, null, database_name) as database_name,
       n_points, n_fields,
       case when url is null then 'no_sink' when error is null then 'written' else 'discarded' end
         as status,
       error
from judged
