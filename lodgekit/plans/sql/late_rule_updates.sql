-- late_rule_updates: expected rows in DuckDB SQL over views named like the tables.
with r as (select * from allocation_rules where updated_at is not null), per_load as (select loaded_at, max(updated_at) as m from r group by loaded_at), prior as (select loaded_at, max(m) over (order by loaded_at rows between unbounded preceding and 1 preceding) as p from per_load) select r.id, r.name, r.updated_at, r.loaded_at, p.p - interval 48 hours as watermark from r join prior p using (loaded_at) where r.updated_at < p.p - interval 48 hours
