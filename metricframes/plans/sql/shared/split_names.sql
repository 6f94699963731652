-- Each gauge name's group and field.
select metric_name,
       if(contains(metric_name, '.'), regexp_replace(metric_name, '\.[^.]*$', ''), metric_name)
         as group_name,
       case when not contains(metric_name, '.') then 'value'
            when regexp_matches(metric_name, '\.[tT][iI][mM][eE]$') then 'time_'
            else string_split(metric_name, '.')[-1] end as field_key
from (select distinct metric_name from observations where metric_name is not null)
