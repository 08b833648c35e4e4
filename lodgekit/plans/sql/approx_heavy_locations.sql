-- approx_heavy_locations: expected rows in DuckDB SQL over views named like the tables.
select location, count(*) / (select count(*) from allocation_rules) as est_share from allocation_rules group by location having count(*) / (select count(*) from allocation_rules) >= 0.01
