select p.post_id, p.community, v.ingested_at as seen_at, v.score as score_at_24h, p.score as latest_score,
       p.score - v.score as later_gain
from {{archived_posts}} p
left join {{archive_visits}} v
       on v.post_id = p.post_id and v.score is not null and v.ingested_at <= p.created_ts + interval 24 hour
where p.created_ts is not null
qualify row_number() over (partition by p.post_id order by v.ingested_at desc, v.snapshot_id desc) = 1
