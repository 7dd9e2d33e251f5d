select community, created_ts::date as date_day,
       row_number() over (partition by community, created_ts::date order by score desc, num_comments desc nulls last, post_id) as place,
       post_id, title, score, num_comments
from {{posts_clean}}
where post_id is not null and community is not null and created_ts is not null and score is not null
qualify place <= 3
