-- Every entry with a value in the four field maps of every point.
select * from (
  select point_id, 1 as type_rank, 'long' as field_type,
         unnest(map_keys(long_fields)) as field_key, unnest(map_values(long_fields)) as value_long
  from metric_points
  union all by name
  select point_id, 2 as type_rank, 'double' as field_type,
         unnest(map_keys(double_fields)) as field_key,
         unnest(map_values(double_fields)) as value_double
  from metric_points
  union all by name
  select point_id, 3 as type_rank, 'string' as field_type,
         unnest(map_keys(string_fields)) as field_key,
         unnest(map_values(string_fields)) as value_string
  from metric_points
  union all by name
  select point_id, 4 as type_rank, 'bool' as field_type,
         unnest(map_keys(bool_fields)) as field_key, unnest(map_values(bool_fields)) as value_bool
  from metric_points)
where value_long is not null or value_double is not null
   or value_string is not null or value_bool is not null
