-- rule_version_counts: expected rows in DuckDB SQL over views named like the tables.
select location, count(*) as row_count, count(distinct id) as distinct_ids, count(*) filter (where status = 'ACTIVE') as active_rows, count(*) filter (where updated_at is null) as null_time_rows, min(updated_at) as first_updated_at, max(updated_at) as last_updated_at from allocation_rules group by location
