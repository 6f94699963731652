-- For each report in `ticks`, all the rows of `used` that it sees.
select *,
       max(t // 1000000) over report - t // 1000000 as age,
       min(t // 5000000) over report as first_slot
from ticks join used using (registry_id)
where t < tick
window report as (partition by registry_id, kind, metric_name, tick)
