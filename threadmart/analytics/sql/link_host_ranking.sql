with hosts as (
    select *, regexp_replace(split_part(split_part(link, '/', 3), ':', 1), '^www\.', '') as host
    from {{link_posts}}
    where created_ts is not null
)
select strftime(created_ts, '%Y-%m') as year_month, host, count(*) as posts, count(distinct community) as communities,
       avg(score) as avg_score, rank() over (partition by year_month order by count(*) desc) as place
from hosts
where host <> ''
group by 1, 2
