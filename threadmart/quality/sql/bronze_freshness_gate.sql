select as_of, count(ingested_at) as recent_rows, count(ingested_at) > 0 as passed
from (values (timestamp '2025-01-20'), (timestamp '2025-01-22')) clocks (as_of)
left join posts_raw on ingested_at at time zone 'UTC' >= as_of - interval 26 hour
group by as_of
