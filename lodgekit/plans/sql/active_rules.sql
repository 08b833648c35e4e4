-- active_rules: expected rows in DuckDB SQL over views named like the tables.
select id, name, status, updated_at, loaded_at, location, location_type, booking_type, scholar_pct, wp_pct, hydra_pct, coaching_pct from allocation_rules where status = 'ACTIVE'
