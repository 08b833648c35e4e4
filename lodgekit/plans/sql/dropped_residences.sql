-- dropped_residences: expected rows in DuckDB SQL over views named like the tables.
with f as (select uuid, residence_name, core_residence_name, contains(residence_name, 'Dropped') as name_dropped, ends_with(core_residence_name, 'Dropped') as core_dropped from residences) select * from f where not (name_dropped is not distinct from false and core_dropped is not distinct from false)
