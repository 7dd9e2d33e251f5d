with placed as (
    select *, time_bucket(interval 2 hour, ingested_at) - to_hours(2 * back) as window_start
    from {{distinct_arrivals}}, range(13) slides (back)
)
select window_start, window_start + interval 26 hour as window_end, community, count(*) as envelopes,
       sum(entries)::bigint as children
from placed
group by window_start, community
