-- duplicate_micromarket_keys: expected rows in DuckDB SQL over views named like the tables.
select uuid, count(*) as row_count, coalesce(list_sort(list(distinct micromarket_name) filter (where micromarket_name is not null)), []) as names, coalesce(list_sort(list(distinct city_id) filter (where city_id is not null)), []) as city_ids from micromarkets group by uuid having count(*) >= 2
