with cells as (
    select ingested_at::date as ingest_day,
           unnest(['post_id', 'title', 'selftext', 'score', 'num_comments',
                   'author', 'permalink', 'post_url', 'is_self', 'created_ts']) as column_name,
           unnest([post_id is null, title is null, selftext is null, score is null, num_comments is null,
                   author is null, permalink is null, post_url is null, is_self is null, created_ts is null]) as is_null
    from {{stg_posts}}
    where ingested_at is not null
),
days as (
    select ingest_day, column_name, count(*) filter (is_null) as null_values, count(*) as sightings
    from cells
    group by 1, 2
),
compared as (
    select d.*, sum(b.null_values) as earlier_nulls, sum(b.sightings) as earlier_sightings
    from days d
    left join days b on b.column_name = d.column_name and b.ingest_day between d.ingest_day - 7 and d.ingest_day - 1
    group by all
)
select ingest_day, column_name, null_values, sightings,
       null_values / sightings as null_share, earlier_nulls / earlier_sightings as usual_share,
       usual_share is null
           or null_share - usual_share <= 0.1
           or null_share - usual_share <= 4 * sqrt(pooled * (1 - pooled) * (1 / sightings + 1 / earlier_sightings))
           as passed
from (select *, (null_values + earlier_nulls) / (sightings + earlier_sightings) as pooled from compared)
