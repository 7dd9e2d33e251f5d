select o.batch_id, o.community, o.batch_id || '/' || o.community as run_id,
       r.fetched_at at time zone 'UTC' as ingested_at, 'forum' as source, r.params, r.body as raw_response,
       case when json_type(try_cast(r.body as json), '$.data.children') = 'ARRAY'
            then json_array_length(try_cast(r.body as json), '$.data.children')::bigint end as child_count
from {{fetch_retry_outcomes}} o
join (select distinct * from listing_responses) r on r.fetch_id = o.deciding_fetch_id
where o.batch_ok
