with chained as (
    select author, created_ts, epoch_us(created_ts) - epoch_us(lag(created_ts) over turns) as gap,
           community <> lag(community) over turns as is_hop
    from {{archived_posts}}
    where author <> '[deleted]' and created_ts is not null
    window turns as (partition by author order by created_ts, post_id)
)
select author, count(*) as posts, avg(gap) / 3.6e9 as avg_gap_hours,
       (stddev_pop(gap) - avg(gap)) / nullif(stddev_pop(gap) + avg(gap), 0) as burstiness,
       count(*) filter (is_hop and gap <= 600e6) as quick_hops, count(distinct hour(created_ts)) as active_hours
from chained
group by author
having count(*) >= 3
