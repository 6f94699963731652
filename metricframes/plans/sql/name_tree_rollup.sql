with levels as (
  select registry_id, short_name, string_split(short_name, '.') as parts,
         unnest(range(1, len(string_split(short_name, '.')) + 1))::integer as depth
  from (select distinct * from observations) join {{short_names}} using (metric_name))
select list_aggregate(parts[:depth], 'string_agg', '.') as path, depth, count(*) as n_rows,
       count(distinct short_name) as n_names, count(distinct registry_id) as n_registries
from levels
group by all
