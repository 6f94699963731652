with period as (select 10 as seconds), ticks as {{ticks}},
used as (select * from {{used}} where kind = 'counter'), seen as {{seen}}
select registry_id, metric_name, report_time, count from {{totals}}
