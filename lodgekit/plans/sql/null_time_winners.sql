-- null_time_winners: expected rows in DuckDB SQL over views named like the tables.
with active as (select * from allocation_rules where status = 'ACTIVE') select location, max(case when updated_at is null then id end) as winner_id, max(updated_at) as newest_dated_at, count(updated_at) as dated_rows from active group by location having count(*) filter (where updated_at is null) > 0
