-- Silver when incomplete sightings are set aside first.
with staged as (
    select * from {{staged_sightings}}
    where post_id is not null and community is not null and ingested_at is not null and created_ts is not null
)
select * from {{latest_of_staged}}
