select post_id, ingested_at, count(*) as n_rows, count(distinct snapshot_id) as n_snapshots
from {{archive_visits}}
group by all
having count(*) > 1
