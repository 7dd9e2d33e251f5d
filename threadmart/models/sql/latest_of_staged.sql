-- Silver from a relation named staged.
select run_id, post_id, community, created_ts, ingested_at, title, selftext, score, num_comments, author, post_url
from staged
qualify row_number() over (partition by post_id order by ingested_at desc nulls last, run_id desc, child_index) = 1
