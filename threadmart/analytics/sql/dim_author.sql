select author, count(*) as posts_total, count(distinct community) as communities,
       min(created_ts)::date as first_seen_date, max(created_ts)::date as last_seen_date,
       sum(score)::bigint as total_score, avg(num_comments) as avg_comments,
       first(community order by posts_there desc, community) as home_community
from (select *, count(*) over (partition by author, community) as posts_there from {{archived_posts}})
where author <> '[deleted]'
group by author
