with posts as {{archive_backfill_merge}},
daily as (
    select * exclude (posts_dod_change, posts_7d_avg, posts_vs_7d_avg) from {{fact_of_posts}}
    where date_day between date '2024-11-01' and date '2024-12-15'
    union all
    select * exclude (posts_dod_change, posts_7d_avg, posts_vs_7d_avg) from {{fct_daily_activity}}
    where date_day is null or date_day not between date '2024-11-01' and date '2024-12-15'
)
select *, coalesce(date_day between date '2024-11-01' and date '2024-12-15', false) as backfilled
from {{trends_of_daily}}
