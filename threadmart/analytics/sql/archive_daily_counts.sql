select community, created_ts::date as date_day, count(*) as posts_count
from {{archived_posts}}
where created_ts is not null
group by all
