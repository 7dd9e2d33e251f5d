with landed as (
    select *, case when json_valid(body) then body end as payload
    from (select distinct * from listing_responses where http_status = 200)
)
select lower(community) as community, (fetched_at at time zone 'UTC')::date as fetch_day,
       count(*) as responses, count(*) - count(payload) as unreadable,
       count(*) filter (json_type(payload, '$.data.children') = 'ARRAY') as listings,
       coalesce(sum(json_array_length(payload, '$.data.children')), 0)::bigint as children,
       coalesce(sum(strlen(body)), 0)::bigint as body_bytes
from landed
group by all
