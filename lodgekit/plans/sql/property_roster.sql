-- property_roster: expected rows in DuckDB SQL over views named like the tables.
with roster as (select r.residence_name, r.core_residence_name, case when r.residence_category is null then null else array_to_string(list_transform(regexp_extract_all(r.residence_category, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda p: case when regexp_matches(p, '^[\p{L}\p{N}]') then upper(p[1]) || lower(p[2:]) else p end), '') end as residence_category, r.estate_gender as gender, r.room_count, r.bed_count, m.micromarket_name, r.micromarket_id, c.city_name from residences r left join micromarkets m on r.micromarket_id = m.uuid left join cities c on m.city_id = c.uuid where r.residence_name not like '%Dropped%' and r.core_residence_name not like '%Dropped') select * from roster
