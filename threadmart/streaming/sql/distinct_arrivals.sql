select distinct run_id, ingested_at, lower(community) as community, coalesce(len(children), 0) as entries
from {{bronze_pages}}
where ingested_at is not null and community is not null
