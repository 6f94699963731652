-- The observations that reports count, each once, with their time in microseconds.
select distinct *, epoch_us(ts) as t
from observations
where ts is not null and metric_name is not null
  and (kind = 'gauge'
       or (kind in ('counter', 'histogram', 'meter') and value_long is not null)
       or (kind = 'timer' and value_long >= 0))
