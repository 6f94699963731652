select measurement, field_key, field_type, count(*) as n_points,
       count(distinct registry_id) as n_registries, min(point_id) as first_point_id,
       row_number() over (field order by min(point_id), min(type_rank)) = 1 as accepted
from {{entries}} join metric_points using (point_id)
where measurement is not null and field_key <> ''
group by measurement, field_key, field_type
window field as (partition by measurement, field_key)
qualify count(*) over field > 1
