with judged as (
  select *, case when row_number() over (partition by seq) > 1 then 'repeat'
                 when ts is null then 'no_time'
                 when metric_name is null then 'no_name'
                 when coalesce(kind, '') not in ('gauge', 'counter', 'histogram', 'meter', 'timer')
                   then 'unknown_kind'
                 when kind <> 'gauge' and value_long is null then 'no_value'
                 when kind = 'timer' and value_long < 0 then 'negative_duration'
                 else 'accepted' end as verdict
  from observations)
select registry_id, verdict, count(*) as n_rows, min(seq) as first_seq, max(seq) as last_seq
from judged
group by all
