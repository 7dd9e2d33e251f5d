select *
from {{archive_visits}}
where post_id is not null
qualify row_number() over (partition by post_id order by ingested_at desc, snapshot_id desc) = 1
