with responses as (
    select distinct fetch_id, batch_id, community, http_status, fetched_at at time zone 'UTC' as fetched_at from listing_responses
)
select r.fetch_id, r.batch_id, r.community, r.fetched_at as refused_at,
       s.fetch_id as recovered_fetch_id, s.fetched_at as recovered_at
from responses r
left join responses s
       on s.http_status = 200 and s.batch_id = r.batch_id and s.community = r.community
      and s.fetched_at > r.fetched_at and s.fetched_at <= r.fetched_at + interval 60 second
where r.http_status in (429, 403)
qualify row_number() over (partition by r.fetch_id order by s.fetched_at, s.fetch_id) = 1
