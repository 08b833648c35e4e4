-- orphan_micromarket_residences: expected rows in DuckDB SQL over views named like the tables.
with o as (select * from residences r where micromarket_id is not null and not exists (select 1 from micromarkets m where m.uuid = r.micromarket_id)) select distinct uuid, residence_name, micromarket_id, exists (select 1 from micromarkets m where lower(regexp_replace(m.uuid, '^[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) = lower(regexp_replace(o.micromarket_id, '^[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))) as near_match from o
