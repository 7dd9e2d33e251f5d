-- Bronze with the elements of each listing; children is null where the payload is no listing.
select run_id, ingested_at at time zone 'UTC' as ingested_at, source, community, raw_response,
       case when json_type(payload, '$.data.children') = 'ARRAY'
            then json_extract(payload, '$.data.children[*]') end as children
from (select *, case when json_valid(raw_response) then raw_response end as payload from posts_raw)
