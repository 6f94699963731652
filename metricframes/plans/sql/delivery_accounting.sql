with reports as (
  select registry_id, report_time, count(*) as tries,
         count(*) filter (http_status between 200 and 299) > 0 as delivered,
         coalesce(max(n_points), 0) as size, sum(body_bytes) as bytes
  from (select distinct * from write_attempts)
  group by all)
select coalesce(prop_host, '') as host_name, coalesce(prop_database, 'metrics') as database_name,
       time_bucket(interval 1 hour, report_time) as hour_start,
       count(*) as n_reports, count(*) filter (not delivered) as n_discarded,
       count(*) filter (tries > 1) as n_retried, sum(tries)::bigint as n_attempts,
       coalesce(sum(size) filter (delivered), 0)::bigint as points_delivered,
       coalesce(sum(size) filter (not delivered), 0)::bigint as points_discarded,
       coalesce(sum(bytes), 0)::bigint as bytes_sent
from reports left join sink_settings using (registry_id)
group by all
