-- Sink settings with their port and period read.
select *,
       if(regexp_full_match(prop_port, '[+-]?[0-9]+'),
          try_cast(prop_port as integer), null) as port,
       if(regexp_full_match(coalesce(prop_period, '10'), '[+-]?[0-9]+'),
          try_cast(coalesce(prop_period, '10') as integer), null) as period,
       case translate(coalesce(prop_unit, 'seconds'),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
         when 'nanoseconds' then 1 when 'microseconds' then 1000 when 'milliseconds' then 1000000
         when 'seconds' then 1000000000 when 'minutes' then 60000000000
         when 'hours' then 3600000000000 when 'days' then 86400000000000 end as unit_nanos,
       period::hugeint * unit_nanos as period_nanos,
       'http://' || prop_host || ':' || port as url,
       coalesce(prop_database, 'metrics') as database_name
from sink_settings
