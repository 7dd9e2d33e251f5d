with days as {{dim_date}},
kinds as (
    select community, is_weekend, count(*) as active_days, sum(posts_count)::bigint as posts
    from {{placed_fact}} fact join days using (date_day)
    group by all
),
spans as (
    select kinds.*, c.posts_total,
           (select count(*) from days
            where days.is_weekend = kinds.is_weekend and date_day between c.first_seen_date and c.last_seen_date) as calendar_days
    from kinds join {{dim_community}} c using (community)
)
select community, is_weekend, active_days, calendar_days, posts,
       posts / calendar_days as posts_per_day, posts / posts_total as share_of_posts
from spans
