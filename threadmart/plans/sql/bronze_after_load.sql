select * from posts_raw
union all
select run_id, ingested_at at time zone 'UTC', source, community, params, raw_response from {{ingest_listings_to_bronze}}
