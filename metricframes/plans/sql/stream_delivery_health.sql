with spread as (
  select *, (epoch_us(sent_at) // 60000000 - unnest(range(5))) * 60000000 as start
  from (select distinct * from write_attempts))
select coalesce(prop_host, '') as host_name, make_timestamptz(start) as window_start,
       count(*) as n_attempts,
       count(*) - count(*) filter (http_status between 200 and 299) as n_failed,
       n_failed / n_attempts as failure_share, max(elapsed_ms) as max_elapsed_ms
from spread left join sink_settings using (registry_id)
group by host_name, start
