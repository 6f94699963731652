-- Every multiple of `period` seconds from a registry's first time through just after its last.
select registry_id,
       unnest(range(min(epoch_us(ts)) // step + 1, max(epoch_us(ts)) // step + 2)) * step as tick
from observations, (select seconds * 1000000::bigint as step from period)
group by registry_id, step
