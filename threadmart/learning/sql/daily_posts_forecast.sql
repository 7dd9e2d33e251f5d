with counts as {{archive_daily_counts}},
grid as (
    select community, date '2024-06-10' + n::int as date_day, n
    from (select distinct community from counts where date_day between date '2024-06-10' and date '2024-12-08'), range(189) days (n)
),
series as (select community, date_day, n, coalesce(posts_count, 0) as posts from grid left join counts using (community, date_day)),
centred as (
    select *, n - avg(n) filter (n < 182) over weekday as distance, avg(posts) filter (n < 182) over weekday as level
    from series
    window weekday as (partition by community, n % 7)
),
fitted as (
    select *, level + distance * regr_slope(posts - level, distance) filter (n < 182) over (partition by community) as value
    from centred
)
select community, date_day, case when value < 0.000001 then 0 else value end as forecast, posts as actual_posts
from fitted
where n >= 182
