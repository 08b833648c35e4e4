-- conflicting_rule_ids: expected rows in DuckDB SQL over views named like the tables.
with s as (select distinct id, name, status, updated_at, loaded_at, location, location_type, booking_type, scholar_pct, wp_pct, hydra_pct, coaching_pct from allocation_rules) select id, count(*) as versions, min(updated_at) as first_updated_at, max(updated_at) as last_updated_at, list_filter([case when count(distinct booking_type) > 1 or (count(booking_type) > 0 and count(booking_type) < count(*)) then 'booking_type' end, case when count(distinct coaching_pct) > 1 or (count(coaching_pct) > 0 and count(coaching_pct) < count(*)) then 'coaching_pct' end, case when count(distinct hydra_pct) > 1 or (count(hydra_pct) > 0 and count(hydra_pct) < count(*)) then 'hydra_pct' end, case when count(distinct loaded_at) > 1 or (count(loaded_at) > 0 and count(loaded_at) < count(*)) then 'loaded_at' end, case when count(distinct location) > 1 or (count(location) > 0 and count(location) < count(*)) then 'location' end, case when count(distinct location_type) > 1 or (count(location_type) > 0 and count(location_type) < count(*)) then 'location_type' end, case when count(distinct name) > 1 or (count(name) > 0 and count(name) < count(*)) then 'name' end, case when count(distinct scholar_pct) > 1 or (count(scholar_pct) > 0 and count(scholar_pct) < count(*)) then 'scholar_pct' end, case when count(distinct status) > 1 or (count(status) > 0 and count(status) < count(*)) then 'status' end, case when count(distinct updated_at) > 1 or (count(updated_at) > 0 and count(updated_at) < count(*)) then 'updated_at' end, case when count(distinct wp_pct) > 1 or (count(wp_pct) > 0 and count(wp_pct) < count(*)) then 'wp_pct' end], lambda x: x is not null) as changed_columns from s group by id having count(*) >= 2
