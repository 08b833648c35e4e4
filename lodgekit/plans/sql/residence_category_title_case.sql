-- residence_category_title_case: expected rows in DuckDB SQL over views named like the tables.
select residence_category, case when residence_category is null then null else array_to_string(list_transform(regexp_extract_all(residence_category, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda p: case when regexp_matches(p, '^[\p{L}\p{N}]') then upper(p[1]) || lower(p[2:]) else p end), '') end as title_category, count(*) as residence_rows from residences group by residence_category
