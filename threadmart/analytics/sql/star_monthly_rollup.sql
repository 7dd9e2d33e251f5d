with labelled as (
    select *, strftime(date_day, '%Y-%m') as year_month,
           coalesce((select min(topic) from watchlist w where lower(w.community) = fact.community), 'unknown') as topic
    from {{placed_fact}} fact
)
select case grouping(year_month, topic, community) when 0 then 'community' when 1 then 'topic' when 3 then 'month' else 'all' end as level,
       year_month, topic, community, sum(posts_count)::bigint as posts,
       coalesce(sum(total_score), 0)::bigint as total_score, coalesce(sum(total_comments), 0)::bigint as total_comments,
       count(distinct community) as communities
from labelled
group by rollup (year_month, topic, community)
having count(*) > 0
