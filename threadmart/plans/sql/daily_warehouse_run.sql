with loaded as {{bronze_after_load}},
posts as (with posts_raw as (from loaded) select * from {{complete_posts}})
select * from {{fact_of_posts}}
where exists (from loaded where epoch_us(ingested_at) >= (select epoch_us(max(fetched_at)) - 26 * 3600000000 from listing_responses))
