-- rule_status_profile: expected rows in DuckDB SQL over views named like the tables.
select status, count(*) as row_count, count(distinct id) as distinct_ids, coalesce(status = 'ACTIVE', false) as is_live, coalesce(upper(regexp_replace(status, '^[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = 'ACTIVE', false) as looks_live from allocation_rules group by status
