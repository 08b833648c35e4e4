-- merged_deny_list: expected rows in DuckDB SQL over views named like the tables.
select name, count(distinct list_kind) as list_count from deny_names group by name
