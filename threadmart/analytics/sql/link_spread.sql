select link, count(*) as posts, count(distinct community) as communities,
       first(post_id order by created_ts, post_id) as first_post_id,
       first(community order by created_ts, post_id) as first_community,
       min(created_ts) as first_posted_at, max(created_ts) as last_posted_at,
       count(*) filter (created_ts <= earliest + interval 24 hour) - 1 as reposts_in_24h
from (select *, min(created_ts) over (partition by link) as earliest from {{link_posts}} where created_ts is not null)
group by link
having count(*) > 1
