with days as (
    select ingested_at::date as ingest_day, count(*) as envelopes, count(*) - count(distinct run_id) as repeated_envelopes,
           count(*) - count(children) as unusable_envelopes, coalesce(sum(len(children)), 0)::bigint as children
    from {{bronze_pages}}
    group by 1
),
counts as (
    select *,
           (select count(*) from {{stg_posts}} where ingested_at::date is not distinct from ingest_day) as staged_rows,
           (select count(*) from {{posts_clean}} where ingested_at::date is not distinct from ingest_day) as kept
    from days
)
select * exclude (staged_rows, kept), children - staged_rows as uncastable, staged_rows - kept as superseded, kept
from counts
