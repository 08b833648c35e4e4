-- deny_near_misses: expected rows in DuckDB SQL over views named like the tables.
with active as (select * from allocation_rules where status = 'ACTIVE'), by_location as (select * from active qualify row_number() over (partition by location order by updated_at desc nulls first, id desc nulls last, loaded_at desc nulls last, name desc nulls last, location desc nulls last, location_type desc nulls last, booking_type desc nulls last, scholar_pct desc nulls last, wp_pct desc nulls last, hydra_pct desc nulls last, coaching_pct desc nulls last, status desc nulls last) = 1), survivors as (select * from by_location qualify row_number() over (partition by name order by updated_at desc nulls first, id desc nulls last, loaded_at desc nulls last, name desc nulls last, location desc nulls last, location_type desc nulls last, booking_type desc nulls last, scholar_pct desc nulls last, wp_pct desc nulls last, hydra_pct desc nulls last, coaching_pct desc nulls last, status desc nulls last) = 1), report_rules as (select * from survivors s where s.name is null or not exists (select 1 from deny_names d where d.name = s.name)), d as (select distinct name as deny_name from deny_names) select r.id, r.name, r.location, d.deny_name from report_rules r join d on lower(regexp_replace(r.name, '^[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = lower(regexp_replace(d.deny_name, '^[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) and r.name <> d.deny_name where r.name is not null
