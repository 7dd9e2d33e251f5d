-- The staging view together with each sighting's position in its page.
select run_id, ingested_at, source, lower(community) as community, post_id,
       nullif(regexp_replace(title, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') as title,
       nullif(regexp_replace(selftext, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') as selftext,
       score, num_comments, author, permalink, 'https://www.forum.example' || url as post_url,
       is_self, created_ts, child_index
from {{typed_elements}}
where len(faults) = 0
