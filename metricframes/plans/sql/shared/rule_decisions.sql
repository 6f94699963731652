-- For each kind and name that some rule fits, the fitting rule with the lowest id.
select o.kind, metric_name, min(rule_id) as rule_id, arg_min(verdict, rule_id) as verdict
from (select distinct kind, metric_name from observations) o
join filter_rules r
  on (r.kind is null or r.kind = o.kind)
 and case match_on when 'prefix' then starts_with(metric_name, match_text)
                   when 'suffix' then ends_with(metric_name, match_text)
                   when 'contains' then contains(metric_name, match_text)
                   when 'equals' then metric_name = match_text end
group by all
