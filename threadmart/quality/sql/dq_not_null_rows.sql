select column_name, snapshot_id, community, post_id
from (
    select *, unnest(['post_id', 'community', 'ingested_at', 'created_ts', 'score', 'num_comments']) as column_name,
           unnest([post_id is null, community is null, ingested_at is null, created_ts is null, score is null,
                   num_comments is null]) as fails
    from post_archive
)
where fails
