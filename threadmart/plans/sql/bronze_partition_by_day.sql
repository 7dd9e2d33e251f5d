select ingested_at::date as ingest_day, count(*) as envelopes, count(distinct run_id) as distinct_envelopes,
       min(ingested_at) as first_ingested_at, max(ingested_at) as last_ingested_at,
       coalesce(sum(strlen(raw_response)), 0)::bigint as payload_bytes
from {{bronze_pages}}
group by all
