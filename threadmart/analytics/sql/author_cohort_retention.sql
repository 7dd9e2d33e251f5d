with posts as (
    select community, author, created_ts, min(created_ts) over (partition by community, author) as joined
    from {{archived_posts}}
    where author <> '[deleted]' and created_ts is not null
)
select community, strftime(joined, '%Y-%m') as cohort_month, date_diff('month', joined, created_ts) as months_since,
       count(distinct author) as active_authors,
       max(count(distinct author)) over (partition by community, cohort_month) as cohort_size,
       active_authors / cohort_size as retention
from posts
group by 1, 2, 3
