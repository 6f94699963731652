-- Each metric name without its application and process prefix.
select distinct metric_name, regexp_replace(metric_name, '^app-[^.]*\.[^.]*\.', '') as short_name
from observations
