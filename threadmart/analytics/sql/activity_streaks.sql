with gaps as (
    select *, date_day - lag(date_day) over (partition by community order by date_day) - 1 as quiet
    from {{archive_daily_counts}}
),
runs as (select *, count(nullif(quiet, 0)) over (partition by community order by date_day) as run from gaps)
select community, min(date_day) as start_day, max(date_day) as end_day, count(*) as streak_days,
       sum(posts_count)::bigint as posts, nullif(max(quiet), 0) as quiet_days_before
from runs
group by community, run
