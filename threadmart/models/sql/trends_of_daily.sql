-- A relation named daily, with its trends over the rows of each community.
select *,
       posts_count - lag(posts_count) over history as posts_dod_change,
       avg(posts_count) over (history rows 6 preceding) as posts_7d_avg,
       posts_count - posts_7d_avg as posts_vs_7d_avg
from daily
window history as (partition by community order by date_day nulls first)
