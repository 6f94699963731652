with period as (select 12 as seconds), ticks as {{ticks}},
used as (select * from {{used}} where kind in ('meter', 'timer')), seen as {{seen}}
select registry_id, kind, metric_name, report_time, m1_rate, m5_rate, m15_rate from {{totals}}
