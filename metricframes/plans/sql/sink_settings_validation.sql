with judged as (
  select *, case when prop_host is null then 'missing_host'
                 when prop_port is null then 'missing_port'
                 when port is null then 'bad_port'
                 when period is null then 'bad_period'
                 when unit_nanos is null then 'bad_unit'
                 when period_nanos < 1000000000 then 'period_too_short'
                 else 'ok' end as status
  from {{sinks}})
select registry_id, judged.status, sound.* exclude (registry_id)
from judged
left join (
  select registry_id, url, database_name, coalesce(prop_username, 'admin') as user_name,
         prop_password is null as default_password, period_nanos / 1e9 as period_seconds
  from judged where status = 'ok') sound using (registry_id)
