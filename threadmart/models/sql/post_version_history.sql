with steps as (
    select * from {{archive_visits}}
    where post_id is not null
    qualify row_number() over (partition by post_id, ingested_at order by snapshot_id desc) = 1
),
flagged as (
    select *, row_number() over visits = 1
              or title is distinct from lag(title) over visits
              or selftext is distinct from lag(selftext) over visits
              or author is distinct from lag(author) over visits as starts
    from steps
    window visits as (partition by post_id order by ingested_at)
),
versions as (
    select post_id, version_no, title, selftext, author, min(ingested_at) as valid_from, count(*) as visits
    from (select *, sum(starts::int) over (partition by post_id order by ingested_at)::bigint as version_no from flagged)
    group by all
)
select post_id, version_no, title, selftext, author, valid_from,
       lead(valid_from) over (partition by post_id order by version_no) as valid_to,
       visits, valid_to is null as is_current
from versions
