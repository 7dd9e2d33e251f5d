-- The daily fact from a relation named posts.
with daily as (
    select created_ts::date as date_day, community, count(*) as posts_count,
           sum(score)::bigint as total_score, sum(num_comments)::bigint as total_comments,
           avg(score) as avg_score, avg(num_comments) as avg_comments
    from posts
    group by all
)
select * from {{trends_of_daily}}
