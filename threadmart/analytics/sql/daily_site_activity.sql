select date_day, count(community) as active_communities, coalesce(sum(posts_count), 0)::bigint as posts,
       coalesce(sum(total_score), 0)::bigint as total_score, coalesce(sum(total_comments), 0)::bigint as total_comments,
       first(community order by posts_count desc, community) as top_community,
       max(posts_count) / sum(posts_count) as top_share,
       sum(coalesce(sum(posts_count), 0)) over (order by date_day)::bigint as posts_to_date
from {{dim_date}} days
left join {{placed_fact}} fact using (date_day)
group by date_day
