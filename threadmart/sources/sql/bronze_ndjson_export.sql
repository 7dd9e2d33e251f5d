-- Without line_text, whose spacing is free.
select run_id, ingested_at, source, community, 6::bigint as key_count, len(children) as child_count
from {{bronze_pages}}
