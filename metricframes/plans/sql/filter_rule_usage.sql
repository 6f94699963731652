with usage as (
  select rule_id, count(distinct (registry_id, kind, metric_name)) as n_series, count(*) as n_rows
  from observations join {{rule_decisions}} using (kind, metric_name)
  group by all)
select filter_rules.*, coalesce(n_series, 0) as n_series, coalesce(n_rows, 0) as n_rows
from filter_rules left join usage using (rule_id)
