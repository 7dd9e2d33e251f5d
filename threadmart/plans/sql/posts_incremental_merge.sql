with staged as (
    select *, case when ingested_at >= timestamp '2025-01-13' then 2
                   when ingested_at >= timestamp '2025-01-06' then 3 else 1 end::bigint as batch
    from {{staged_sightings}}
),
batches as (select post_id, min(batch) as inserted_batch from staged group by post_id)
select p.*, b.inserted_batch, e.batch as updated_batch
from {{latest_of_staged}} p
join batches b on b.post_id is not distinct from p.post_id
join (select distinct run_id, batch from staged) e on e.run_id = p.run_id
