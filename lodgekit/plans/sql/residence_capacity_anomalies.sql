-- residence_capacity_anomalies: expected rows in DuckDB SQL over views named like the tables.
select distinct uuid, room_count, bed_count, case when room_count is null or bed_count is null then 'missing' when room_count <= 0 or bed_count <= 0 then 'non_positive' when bed_count < room_count then 'beds_below_rooms' end as issue from residences where case when room_count is null or bed_count is null then 'missing' when room_count <= 0 or bed_count <= 0 then 'non_positive' when bed_count < room_count then 'beds_below_rooms' end is not null
