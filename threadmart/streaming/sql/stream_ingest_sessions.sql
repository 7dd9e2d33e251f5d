with gaps as (
    select *, ingested_at > lag(ingested_at) over (partition by community order by ingested_at) + interval 26 hour as after_outage
    from {{distinct_arrivals}}
),
stretches as (select *, count(*) filter (after_outage) over (partition by community order by ingested_at) as stretch from gaps)
select community, min(ingested_at) as first_ingested_at, max(ingested_at) as last_ingested_at,
       max(ingested_at) + interval 26 hour as fresh_until, count(*) as envelopes
from stretches
group by community, stretch
