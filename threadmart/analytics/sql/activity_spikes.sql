with days as {{archive_daily_counts}},
baselines as (
    select d.community, d.date_day, d.posts_count,
           coalesce(sum(b.posts_count), 0) as total, coalesce(sum(b.posts_count * b.posts_count), 0) as squares
    from days d
    left join days b on b.community = d.community and b.date_day between d.date_day - 28 and d.date_day - 1
    where d.date_day - 28 >= (select min(date_day) from days where community = d.community)
    group by all
)
select community, date_day, posts_count, total / 28 as baseline_mean,
       sqrt(28 * squares - total * total) / 28 as baseline_stddev,
       (posts_count - baseline_mean) / nullif(baseline_stddev, 0) as z_score
from baselines
where posts_count >= 3 and 28 * posts_count > total
  and (28 * posts_count - total) * (28 * posts_count - total) > 9 * (28 * squares - total * total)
