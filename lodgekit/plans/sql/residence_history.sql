-- residence_history: expected rows in DuckDB SQL over views named like the tables.
with pubs as (select published_at, row_number() over (order by published_at) k, lead(published_at) over (order by published_at) nxt from (select distinct published_at from residence_captures)),
seen as (select distinct c.*, k, nxt from residence_captures c join pubs using (published_at)),
starts as (
  select s.*, not exists (select 1 from seen p where p.k = s.k - 1 and p.uuid = s.uuid
    and (p.residence_name, p.core_residence_name, p.residence_category, p.estate_gender, p.room_count, p.bed_count, p.micromarket_id)
      is not distinct from (s.residence_name, s.core_residence_name, s.residence_category, s.estate_gender, s.room_count, s.bed_count, s.micromarket_id)) as first
  from seen s),
runs as (select *, sum(first::int) over (partition by uuid, residence_name, core_residence_name, residence_category, estate_gender, room_count, bed_count, micromarket_id order by k) run from starts)
select uuid, residence_name, core_residence_name, residence_category, estate_gender, room_count, bed_count, micromarket_id,
  min(published_at) valid_from, nullif(max(coalesce(nxt, timestamp 'infinity')), timestamp 'infinity') valid_to
from runs group by uuid, residence_name, core_residence_name, residence_category, estate_gender, room_count, bed_count, micromarket_id, run
