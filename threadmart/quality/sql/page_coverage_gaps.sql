with seen as (
    select distinct run_id, community, ingested_at, post_id from {{stg_posts}}
    where post_id is not null and community is not null and ingested_at is not null
),
pages as (
    select run_id, community, ingested_at,
           lag(run_id) over (partition by community order by ingested_at, run_id) as previous_run_id
    from (select distinct run_id, community, ingested_at from seen)
)
select pages.*, count(*) as posts,
       case when previous_run_id is not null then count(earlier.post_id) end as shared_posts,
       previous_run_id is not null and count(earlier.post_id) = 0 as is_gap
from pages
join seen using (run_id)
left join seen earlier on earlier.run_id = previous_run_id and earlier.post_id = seen.post_id
group by pages.run_id, pages.community, pages.ingested_at, previous_run_id
