-- micromarkets_without_city: expected rows in DuckDB SQL over views named like the tables.
select m.uuid, m.micromarket_name, m.city_id, case when m.city_id is null then 'missing' else 'unknown' end as reason from micromarkets m where m.city_id is null or not exists (select 1 from cities c where c.uuid = m.city_id)
