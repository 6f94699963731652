with period as (select 10 as seconds), ticks as {{ticks}}, used as {{used}}, seen as {{seen}}
select measurement,
       replace(regexp_replace(metric_name, '[, =]', '\\\0', 'g'), chr(10), '\n') as tag_text,
       report_time, n_fields, count
from {{totals}}
where kind <> 'gauge' or value_long is not null or value_double is not null
   or value_string is not null or value_bool is not null
