-- Every series at every report of the sinks that can start.
with running as (
  select registry_id, url, prop_host, database_name, period_nanos, epoch_us(started_at) as origin,
         epoch_us(coalesce(stopped_at, latest)) as until
  from registries
  join {{sinks}} using (registry_id)
  join (select registry_id, max(ts) as latest from observations group by all) using (registry_id)
  where url is not null and period_nanos >= 1000000000),
ticks as (
  select registry_id,
         (origin + unnest(range(1, ((until - origin) * 1000 // period_nanos)::bigint + 1))
                   * period_nanos // 1000)::bigint as tick
  from running),
used as {{used}}, seen as {{seen}}
select * from {{totals}} join running using (registry_id)
