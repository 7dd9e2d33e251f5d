select community, min(created_ts)::date as first_seen_date, max(created_ts)::date as last_seen_date,
       count(*) as posts_total, avg(score) as avg_score_all_time, avg(num_comments) as avg_comments_all_time
from {{posts_clean}}
group by community
order by posts_total desc
