with listed as (
    select lower(community) as community, coalesce(max(page_limit), 5) as listed_limit
    from watchlist where is_active group by 1
),
peaks as (
    select listed.*, coalesce(max(posts_count), 0) as peak_daily_posts
    from listed
    left join {{fct_daily_activity}} fact
        on fact.community = listed.community and date_day between date '2025-01-06' and date '2025-01-20'
    group by all
)
select community, peak_daily_posts, least(greatest(listed_limit, needed), 100)::bigint as page_limit,
       ((needed + 99) // 100)::bigint as fetches_per_day, '{"limit":' || page_limit || ',"raw_json":1}' as params
from (select *, greatest((peak_daily_posts * 3 + 1) // 2, 1) as needed from peaks)
