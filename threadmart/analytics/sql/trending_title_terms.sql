with weekly as (
    select date_trunc('week', created_ts)::date as week_start, term, count(*) as posts
    from {{title_terms}}
    where created_ts is not null
    group by all
),
compared as (
    select w.*, coalesce(p.posts, 0) as previous_posts, w.posts - coalesce(p.posts, 0) as rise
    from weekly w
    left join weekly p on p.term = w.term and p.week_start = w.week_start - 7
)
select week_start, row_number() over (partition by week_start order by rise desc, term) as place,
       term, posts, previous_posts, rise
from compared
where rise > 0
qualify place <= 20
