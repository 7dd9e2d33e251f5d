select * replace (ingested_at at time zone 'UTC' as ingested_at, created_ts at time zone 'UTC' as created_ts,
                  lower(community) as community)
from post_archive
