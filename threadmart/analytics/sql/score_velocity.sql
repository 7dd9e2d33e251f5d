with steps as (
    select * from {{archive_visits}}
    where post_id is not null and score is not null
    qualify row_number() over (partition by post_id, ingested_at order by snapshot_id desc) = 1
)
select post_id, ingested_at, lag(ingested_at) over visits as previous_at, score,
       score - lag(score) over visits as score_change, num_comments - lag(num_comments) over visits as comments_change,
       score_change / ((epoch_us(ingested_at) - epoch_us(previous_at)) / 3600000000) as score_per_hour
from steps
window visits as (partition by post_id order by ingested_at)
qualify previous_at is not null
