-- The reports that no attempt delivered.
select registry_id, report_time
from write_attempts
group by all
having count(*) filter (http_status between 200 and 299) = 0
