select registry_id, report_time, url, database_name, count(*) as n_points,
       coalesce(sum(count), 0)::bigint as count_total,
       if(prop_host = 'tsdb-c.metrics.example' or minute(report_time at time zone 'UTC') = 0,
          'discarded', 'written') as status
from {{scheduled_totals}}
where kind <> 'gauge' or value_long is not null or value_double is not null
   or value_string is not null or value_bool is not null
group by all
