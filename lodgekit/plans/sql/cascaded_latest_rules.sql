-- cascaded_latest_rules: expected rows in DuckDB SQL over views named like the tables.
with active as (select * from allocation_rules where status = 'ACTIVE'), by_location as (select * from active qualify row_number() over (partition by location order by updated_at desc nulls first, id desc nulls last, loaded_at desc nulls last, name desc nulls last, location desc nulls last, location_type desc nulls last, booking_type desc nulls last, scholar_pct desc nulls last, wp_pct desc nulls last, hydra_pct desc nulls last, coaching_pct desc nulls last, status desc nulls last) = 1), survivors as (select * from by_location qualify row_number() over (partition by name order by updated_at desc nulls first, id desc nulls last, loaded_at desc nulls last, name desc nulls last, location desc nulls last, location_type desc nulls last, booking_type desc nulls last, scholar_pct desc nulls last, wp_pct desc nulls last, hydra_pct desc nulls last, coaching_pct desc nulls last, status desc nulls last) = 1) select id, name, status, updated_at, loaded_at, location, location_type, booking_type, scholar_pct, wp_pct, hydra_pct, coaching_pct from survivors
