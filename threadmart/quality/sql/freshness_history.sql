with arrivals as (select ingested_at at time zone 'UTC' as arrived, lower(community) as community from posts_raw),
hours as (
    select unnest(generate_series(date_trunc('hour', min(arrived)), date_trunc('hour', max(arrived)), interval 1 hour)) as as_of
    from arrivals
)
select as_of, count(arrived) as recent_rows, count(distinct community) as recent_communities, recent_rows > 0 as passed
from hours
left join arrivals on arrived between as_of - interval 26 hour and as_of
group by as_of
