-- published_version_expiry: expected rows in DuckDB SQL over views named like the tables.
with kept as (select distinct published_at from residence_captures order by published_at desc limit 3),
listed as (
  select r.published_at from residence_captures r
  left join micromarkets m on m.uuid = r.micromarket_id left join cities c on c.uuid = m.city_id
  where r.residence_name not like '%Dropped%' and r.core_residence_name not like '%Dropped')
select k.published_at, count(l.published_at) as published_rows from kept k left join listed l using (published_at) group by all
