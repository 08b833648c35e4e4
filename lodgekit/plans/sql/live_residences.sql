-- live_residences: expected rows in DuckDB SQL over views named like the tables.
select * from residences where residence_name not like '%Dropped%' and core_residence_name not like '%Dropped'
