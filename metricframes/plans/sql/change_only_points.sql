with contents as (
  select point_id,
         list((type_rank, field_key, value_long, value_double, value_string, value_bool)
              order by type_rank, field_key) as content
  from {{entries}}
  group by all)
select point_id, registry_id, measurement, metric_name, point_time,
       case when row_number() over series = 1 then 'first'
            when content is distinct from lag(content) over series then 'changed'
            when five_minutes > lag(five_minutes) over series then 'heartbeat' end as reason
from {{series_points}} left join contents using (point_id)
window series as (partition by registry_id, measurement, metric_name order by point_time, point_id)
qualify reason is not null
