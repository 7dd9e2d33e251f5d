with either as (
    select coalesce(s.community, a.community) as community, coalesce(s.created_ts, a.created_ts) as created_ts,
           s.post_id is not null as is_in_silver, a.post_id is not null as is_in_archive
    from (select * from {{posts_clean}} where post_id is not null) s
    full join {{archived_posts}} a on a.post_id = s.post_id
),
counted as (
    select community, count(*) filter (is_in_silver) as in_silver, count(*) filter (is_in_archive) as in_archive,
           count(*) filter (is_in_silver and is_in_archive) as in_both
    from either
    where community is not null
      and epoch_us(created_ts) >= (select epoch_us(min(ingested_at)) from posts_raw)
      and epoch_us(created_ts) <= (select epoch_us(max(ingested_at)) from posts_raw)
      and epoch_us(created_ts) >= (select epoch_us(min(created_ts)) from post_archive)
      and epoch_us(created_ts) <= (select epoch_us(max(created_ts)) from post_archive)
    group by community
)
select *, case when in_both > 0 then (in_silver + 1) * (in_archive + 1) / (in_both + 1) - 1 end as estimated_posts,
       case when in_silver = 0 then 0 else in_silver / estimated_posts end as caught_share
from counted
