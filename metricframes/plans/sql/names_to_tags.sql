with names as (
  select metric_name, string_split(metric_name, '.') as parts,
         starts_with(metric_name, 'app-') and len(parts) > 2 as prefixed,
         if(prefixed, parts[3:], parts) as rest
  from (select distinct metric_name from observations where metric_name is not null))
select metric_name, if(prefixed, parts[1], null) as app_tag,
       if(prefixed, parts[2], null) as process_tag, if(len(rest) > 1, rest[1], null) as source_tag,
       if(len(rest) > 1, list_aggregate(rest[2:], 'string_agg', '.'), rest[1]) as metric_tag
from names
