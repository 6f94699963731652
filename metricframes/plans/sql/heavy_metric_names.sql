select metric_name, count(*) as estimated_rows, (sum(count(*)) over ())::bigint as total_rows
from observations
where metric_name is not null
group by metric_name
qualify estimated_rows >= 0.002 * total_rows
