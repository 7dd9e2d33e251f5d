select community, dayofweek(created_ts) + 1 as day_of_week, hour(created_ts) as hour_of_day, count(*) as posts,
       avg(score) as avg_score, count(*) / sum(count(*)) over (partition by community) as share
from {{archived_posts}}
where created_ts is not null
group by 1, 2, 3
