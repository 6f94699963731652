select point_id, registry_id, measurement, metric_name, point_time,
       make_timestamp(epoch_us(point_time))::date as point_day
from {{series_points}}
qualify point_day = max(point_day) over ()
     or point_time = max(point_time)
          over (partition by registry_id, measurement, metric_name, five_minutes)
