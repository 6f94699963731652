with minutes as (
  select registry_id, metric_name, t // 60000000 as minute,
         last(coalesce(value_long::double, value_double) order by t, seq) as number
  from {{used}}
  where kind = 'gauge' and (value_long is not null or isfinite(value_double))
  group by all),
pairs as (
  select registry_id, a.metric_name as name_a, b.metric_name as name_b,
         a.number - min(a.number) over pair as x, b.number - min(b.number) over pair as y
  from minutes a join minutes b using (registry_id, minute)
  where a.metric_name < b.metric_name
  window pair as (partition by registry_id, a.metric_name, b.metric_name))
select registry_id, name_a, name_b, count(*) as n_minutes,
       case when max(x) = 0 or max(y) = 0 then null
            when abs(corr(x, y)) < 1e-9 then 0 else corr(x, y) end as correlation
from pairs
group by all
having count(*) >= 8
