select b.community, b.bronze_rows, coalesce(f.posts, 0) as silver_posts, coalesce(f.days, 0) as fact_days,
       coalesce(f.posts, 0) as fact_posts
from (select lower(community) as community, count(*) as bronze_rows from {{bronze_after_load}} group by all) b
left join (select community, sum(posts_count)::bigint as posts, count(*) as days from {{daily_warehouse_run}} group by all) f
       on f.community = b.community
