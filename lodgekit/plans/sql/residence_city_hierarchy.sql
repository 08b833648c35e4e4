-- residence_city_hierarchy: expected rows in DuckDB SQL over views named like the tables.
select r.uuid, r.residence_name, r.micromarket_id, m.micromarket_name, m.city_id, c.city_name from residences r left join micromarkets m on r.micromarket_id = m.uuid left join cities c on m.city_id = c.uuid
