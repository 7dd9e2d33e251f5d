with posts as (
    select p.community, p.created_ts::date as date_day, p.score, v.snapshot_id as early_visit, v.score as early
    from {{archived_posts}} p
    left join {{archive_visits}} v on v.post_id = p.post_id and v.ingested_at::date <= p.created_ts::date
    where p.created_ts is not null
    qualify row_number() over (partition by p.post_id order by v.ingested_at desc, v.snapshot_id desc) = 1
)
select community, date_day, count(early_visit) as early_posts, count(*) as final_posts,
       count(*) - count(early_visit) as late_posts,
       coalesce(sum(early), 0)::bigint as early_score, coalesce(sum(score), 0)::bigint as final_score
from posts
group by all
