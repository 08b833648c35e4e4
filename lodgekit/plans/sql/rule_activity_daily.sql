-- rule_activity_daily: expected rows in DuckDB SQL over views named like the tables.
select cast(updated_at as date) as day, status, count(*) as row_count, count(distinct id) as distinct_ids from allocation_rules where updated_at is not null group by 1, 2
