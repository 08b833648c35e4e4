-- roster_snapshot_diff: expected rows in DuckDB SQL over views named like the tables.
with pubs as (select published_at, lag(published_at) over (order by published_at) earlier from (select distinct published_at from residence_captures)),
listed as (select published_at, uuid, max(residence_name) as name from residence_captures where residence_name not like '%Dropped%' and core_residence_name not like '%Dropped' group by all),
captured as (select distinct published_at, uuid from residence_captures)
select p.published_at, l.uuid, 'added' as change, exists (select 1 from captured c where c.published_at = p.earlier and c.uuid = l.uuid) as in_both_captures, l.name as residence_name
from pubs p join listed l on l.published_at = p.published_at
where p.earlier is not null and not exists (select 1 from listed e where e.published_at = p.earlier and e.uuid = l.uuid)
union all
select p.published_at, l.uuid, 'dropped', exists (select 1 from captured c where c.published_at = p.published_at and c.uuid = l.uuid), l.name
from pubs p join listed l on l.published_at = p.earlier
where not exists (select 1 from listed e where e.published_at = p.published_at and e.uuid = l.uuid)
