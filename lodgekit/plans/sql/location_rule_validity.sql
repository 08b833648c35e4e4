-- location_rule_validity: expected rows in DuckDB SQL over views named like the tables.
with d as (select location, id, updated_at, max(name) as name from allocation_rules where status = 'ACTIVE' and updated_at is not null group by location, id, updated_at) select location, id, name, updated_at as valid_from, lead(updated_at) over w as valid_to, lead(updated_at) over w is null as is_current from d window w as (partition by location order by updated_at, id)
