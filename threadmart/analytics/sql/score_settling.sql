with visits as (select * from {{archive_visits}} where score is not null and post_id is not null),
finals as (
    select * from visits qualify row_number() over (partition by post_id order by ingested_at desc, snapshot_id desc) = 1
),
known as (
    select lower(f.community) as community, hours, v.score, f.score as final_score
    from finals f
    join visits v using (post_id)
    join unnest([1, 3, 6, 12, 24, 48, 96]) ages(hours) on epoch_us(v.ingested_at) - epoch_us(f.created_ts) <= hours * 3.6e9
    where epoch_us(f.ingested_at) - epoch_us(f.created_ts) > 96 * 3.6e9
    qualify row_number() over (partition by post_id, hours order by v.ingested_at desc, v.snapshot_id desc) = 1
)
select community, hours::bigint as age_hours, count(*) as posts, sum(score)::bigint as score_then,
       sum(final_score)::bigint as score_in_the_end,
       case when score_in_the_end > 0 then score_then / score_in_the_end end as reached_share
from known
group by 1, 2
