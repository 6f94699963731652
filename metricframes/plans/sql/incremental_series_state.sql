select registry_id, kind, metric_name, min(ts) as first_ts, max(ts) as last_ts,
       count(distinct epoch_us(received_at) // 21600000000) as n_loads,
       last(value_long order by t, seq) filter (kind = 'gauge') as value_long,
       last(if(isfinite(value_double), value_double, null) order by t, seq)
         filter (kind = 'gauge') as value_double,
       last(value_string order by t, seq) filter (kind = 'gauge') as value_string,
       last(value_bool order by t, seq) filter (kind = 'gauge') as value_bool,
       sum(case when kind in ('counter', 'meter') then value_long
                when kind <> 'gauge' then 1 end)::bigint as count,
       min(value_long) filter (kind in ('histogram', 'timer')) as min,
       max(value_long) filter (kind in ('histogram', 'timer')) as max
from {{used}}
group by all
