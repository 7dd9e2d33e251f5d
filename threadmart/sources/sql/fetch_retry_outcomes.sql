with responses as (select distinct * from listing_responses),
deciding as (
    select * from responses
    where attempt <= 3 and (http_status is null or http_status not in (429, 403))
    qualify row_number() over (partition by batch_id, community order by attempt, fetch_id) = 1
),
fetches as (
    select f.batch_id, f.community,
           case when d.fetch_id is null then 'throttled'
                when d.http_status is null then 'timeout'
                when d.http_status not between 200 and 399 then 'http_error'
                when d.body is null or not json_valid(d.body) then 'bad_body'
                else 'ok' end as outcome,
           d.fetch_id as deciding_fetch_id,
           (select count(*) from responses r
            where r.batch_id = f.batch_id and r.community = f.community and r.attempt <= 3
              and (d.fetch_id is null or (r.attempt, r.fetch_id) < (d.attempt, d.fetch_id))) as refusals
    from (select distinct batch_id, community from responses) f
    left join deciding d using (batch_id, community)
)
select *, (case refusals when 0 then 0 when 1 then 1 when 2 then 3 else 7 end)::bigint as backoff_seconds,
       bool_and(outcome = 'ok') over (partition by batch_id) as batch_ok
from fetches
