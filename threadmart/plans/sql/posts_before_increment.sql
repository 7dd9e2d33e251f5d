with staged as (select * from {{staged_sightings}} where ingested_at is null or ingested_at < timestamp '2025-01-13')
select * from {{latest_of_staged}}
