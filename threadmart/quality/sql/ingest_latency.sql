with delays as (
    select community, floor((epoch_us(ingested_at) - epoch_us(created_ts)) / 1000000)::bigint as delay
    from {{staged_sightings}}
    where post_id is not null and community is not null and ingested_at is not null and created_ts is not null
    qualify row_number() over (partition by post_id order by ingested_at, run_id, child_index) = 1
)
select community, count(*) as posts,
       list(delay order by delay)[(count(*) + 1) // 2] as median_seconds,
       list(delay order by delay)[(95 * count(*) + 99) // 100] as p95_seconds,
       max(delay) as max_seconds, count(*) filter (delay > 26 * 3600) as late_posts
from delays
group by community
