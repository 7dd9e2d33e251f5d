select run_id, ingested_at, source, community, post_id, title, selftext, score, num_comments, author,
       permalink, url, is_self, created_ts as created_at_utc
from {{typed_elements}}
where len(faults) = 0
