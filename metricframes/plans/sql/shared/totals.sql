-- Per series and report in `seen`: the gauge reading, the count and the four rates per second.
with marked as (
  select *, t // 5000000 as slot, tick // 5000000 - 1 - t // 5000000 as slots_since,
         case kind when 'meter' then value_long when 'timer' then 1 end as marks
  from seen),
shares as (
  select *, [if(slots_since < 0, marks * 0.0,
                marks / 5 * if(slot = first_slot, 1, 1 - exp(-5 / tau))
                  * exp(-5 * slots_since / tau))
             for tau in [60, 300, 900]] as share
  from marked),
summed as (
  select registry_id, kind, metric_name, tick,
         last({'l': value_long, 'd': value_double, 's': value_string, 'b': value_bool}
              order by t, seq) filter (kind = 'gauge') as reading,
         sum(case when kind in ('counter', 'meter') then value_long
                  when kind <> 'gauge' then 1 end)::bigint as count,
         sum(marks) / ((tick - min(first_slot) * 5000000) / 1e6) as mean_rate,
         sum(share[1]) as m1, sum(share[2]) as m5, sum(share[3]) as m15
  from shares
  group by registry_id, kind, metric_name, tick)
select registry_id, kind, metric_name, tick,
       make_timestamptz(tick // 1000 * 1000) as report_time,
       'SparkMetrics-' || upper(kind[1]) || kind[2:] as measurement,
       reading.l as value_long, if(isfinite(reading.d), reading.d, null) as value_double,
       reading.s as value_string, reading.b as value_bool,
       count, mean_rate,
       if(abs(m1) < 1e-12, 0, m1) as m1_rate,
       if(abs(m5) < 1e-12, 0, m5) as m5_rate,
       if(abs(m15) < 1e-12, 0, m15) as m15_rate,
       case kind when 'meter' then 'events/second' when 'timer' then 'calls/second' end
         as rate_unit,
       if(kind = 'timer', 'milliseconds', null) as duration_unit,
       case kind when 'histogram' then 11 when 'meter' then 6 when 'timer' then 17 else 1 end
         as n_fields
from summed
