with firsts as (
    select run_id from {{stg_posts}}
    where post_id is not null and community is not null and ingested_at is not null
    qualify row_number() over (partition by post_id order by ingested_at, run_id) = 1
),
pages as (
    select distinct run_id, lower(community) as community,
           (select count(*) from firsts where firsts.run_id = posts_raw.run_id) as found
    from posts_raw
    where community is not null and ingested_at is not null
)
select community, count(*) as fetches, count(*) filter (found = 0) as idle_fetches, sum(found)::bigint as new_posts,
       max(found) as most_new_posts, idle_fetches / fetches as idle_share
from pages
group by community
