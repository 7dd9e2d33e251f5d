with lines as {{checked_lines}}
select file_name, run_id, ingested_at, source, community, params, raw_response, child_count
from lines
where state = 'valid' and file_name not in (select file_name from lines where state = 'broken')
