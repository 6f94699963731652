with pauses as (
  select *, epoch_us(received_at)
            - epoch_us(lag(received_at) over (partition by registry_id order by received_at))
           as pause
  from (select distinct seq, registry_id, received_at from observations)),
numbered as (
  select *, count(*) filter (pause > 30000000)
              over (partition by registry_id order by received_at) as session
  from pauses)
select registry_id, min(received_at) as first_received, max(received_at) as last_received,
       max(received_at) + interval 30 second as silent_at, count(*) as n_rows
from numbered
group by registry_id, session
