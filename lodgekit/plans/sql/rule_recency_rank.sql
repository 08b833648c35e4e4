-- rule_recency_rank: expected rows in DuckDB SQL over views named like the tables.
select id, name, location, updated_at, row_number() over (partition by location order by updated_at desc nulls first, id desc nulls last, name desc nulls last) as recency_rank from allocation_rules where status = 'ACTIVE'
