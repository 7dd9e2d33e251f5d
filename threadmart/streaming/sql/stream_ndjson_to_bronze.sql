select run_id, ingested_at, ingested_at::date as ingest_day, source, community, params, raw_response, child_count
from {{checked_lines}}
where state = 'valid'
qualify row_number() over (partition by run_id order by file_name, line_no) = 1
