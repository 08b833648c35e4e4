-- tied_latest_versions: expected rows in DuckDB SQL over views named like the tables.
with active as (select * from allocation_rules where status = 'ACTIVE'), g as (select location, max(updated_at) as top, bool_or(updated_at is null) as has_null from active group by location) select a.location, g.top as top_updated_at, count(distinct a.id) as tied_ids, max(a.id) as winner_id from active a join g on a.location is not distinct from g.location and a.updated_at = g.top where not g.has_null group by a.location, g.top having count(distinct a.id) > 1
