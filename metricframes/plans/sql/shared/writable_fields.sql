-- The fields that a store accepts, of the points that have a measurement and a time.
select e.*, registry_id, measurement, tags['metricsTag'] as metric_name,
       make_timestamptz(epoch_us(point_time) // 1000 * 1000) as point_time,
       list_sort([tag for tag in map_entries(tags) if tag.key <> '' and tag.value <> ''])
         as tag_list
from {{entries}} e join metric_points using (point_id)
where measurement is not null and point_time is not null
  and field_key <> '' and coalesce(isfinite(value_double), true)
qualify type_rank = min(type_rank) over (partition by point_id, field_key)
