select date_day,
       row_number() over (partition by date_day order by round(posts_vs_7d_avg, 6) desc, posts_count desc, community) as place,
       community, posts_count, posts_7d_avg, posts_vs_7d_avg
from {{placed_fact}}
where round(posts_vs_7d_avg, 6) > 0
qualify place <= 10
