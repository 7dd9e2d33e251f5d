with weeks as (
    select community, isoyear(date_day) as iso_year, weekofyear(date_day) as iso_week,
           date_trunc('week', date_day)::date as week_start, sum(posts_count)::bigint as posts
    from {{placed_fact}}
    group by all
)
select w.*, coalesce(p.posts, 0) as previous_posts, w.posts / p.posts - 1 as growth,
       w.posts / sum(w.posts) over (partition by w.week_start) as share_of_week
from weeks w
left join weeks p on p.community = w.community and p.week_start = w.week_start - 7
