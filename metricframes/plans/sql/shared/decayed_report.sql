-- All fields of every series in `used` at every report in `ticks`.
with seen as {{seen}}, samples as {{decayed_samples}}
select * from {{totals}} left join {{distribution}} using (registry_id, kind, metric_name, tick)
