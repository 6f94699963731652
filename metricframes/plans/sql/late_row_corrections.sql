with period as (select 10 as seconds), ticks as {{ticks}},
used as (select * from {{used}} where kind = 'counter')
select registry_id, metric_name, make_timestamptz(tick) as report_time,
       sum(if(epoch_us(received_at) < tick, value_long, 0))::bigint as reported_count,
       sum(value_long)::bigint as count,
       count(*) filter (epoch_us(received_at) >= tick) as n_missing
from {{seen}}
group by all
having reported_count <> sum(value_long)
