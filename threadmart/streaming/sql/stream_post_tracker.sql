select post_id, count(distinct snapshot_id) as visits, min(ingested_at) as first_seen_at, max(ingested_at) as last_seen_at,
       first(score order by ingested_at, snapshot_id) as first_score,
       last(score order by ingested_at, snapshot_id) as latest_score,
       max(score) as peak_score,
       first(ingested_at order by score desc, ingested_at) filter (score is not null) as peak_at,
       min(ingested_at) filter (selftext in ('[removed]', '[deleted]')) as taken_down_at
from {{archive_visits}}
where post_id is not null
group by post_id
