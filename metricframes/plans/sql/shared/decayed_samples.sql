-- The samples in `seen` that are at most 900 seconds older than the newest, weighted by age.
select *, round(1000000 * exp(-0.015 * age))::bigint as weight
from seen
where kind in ('histogram', 'timer') and age <= 900
