-- roster_capacity_bridge: expected rows in DuckDB SQL over views named like the tables.
with pubs as (select published_at, lead(published_at) over (order by published_at) as next_at from (select distinct published_at from residence_captures)),
listed as (
  select published_at, uuid, micromarket_id, coalesce(bed_count, 0) as beds from residence_captures
  where residence_name not like '%Dropped%' and core_residence_name not like '%Dropped'
  qualify row_number() over (partition by published_at, uuid order by micromarket_id desc nulls last, bed_count desc nulls last) = 1),
earlier as (select p.next_at as published_at, l.uuid, l.micromarket_id, l.beds from listed l join pubs p using (published_at) where p.next_at is not null),
later as (select * from listed where published_at > (select min(published_at) from pubs)),
parts as (
  select e.published_at, e.micromarket_id, e.beds as b, 0 as o, case when l.uuid is null then e.beds else 0 end as c, 0 as mi,
    case when l.uuid is not null and l.micromarket_id is distinct from e.micromarket_id then e.beds else 0 end as mo,
    case when l.uuid is not null and l.micromarket_id is not distinct from e.micromarket_id then l.beds - e.beds else 0 end as r, 0 as a
  from earlier e left join later l using (published_at, uuid)
  union all
  select l.published_at, l.micromarket_id, 0, case when e.uuid is null then l.beds else 0 end, 0,
    case when e.uuid is not null and l.micromarket_id is distinct from e.micromarket_id then l.beds else 0 end, 0, 0, l.beds
  from later l left join earlier e using (published_at, uuid))
select published_at, micromarket_id, sum(b)::bigint as beds_before, sum(o)::bigint as opened_beds, sum(c)::bigint as closed_beds,
  sum(mi)::bigint as moved_in_beds, sum(mo)::bigint as moved_out_beds, sum(r)::bigint as resized_beds, sum(a)::bigint as beds_after
from parts group by all
