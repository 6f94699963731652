select measurement,
       coalesce(array_to_string([tag.key || '=' || tag.value for tag in tag_list], ','), '')
         as tag_set,
       point_time, field_key, value_long, value_double, value_string, value_bool, point_id
from {{writable_fields}}
qualify point_id = max(point_id) over (partition by measurement, tag_set, point_time, field_key)
