with winners as (
    select * from {{staged_sightings}}
    qualify row_number() over (partition by post_id order by ingested_at desc nulls last, run_id desc, child_index) = 1
),
extracted as (
    select winners.*,
           json_extract(children[child_index + 1],
                        ['$.data.flair', '$.data.tags[0]', '$.data.preview.images[0].url', '$.data.edited']) as fields
    from winners
    join (select distinct run_id, children from {{bronze_pages}}) using (run_id)
),
typed as (
    select *, [case when json_type(f) = 'VARCHAR' then f ->> '$' end for f in fields] as texts,
           case when json_type(fields[4]) in ('BIGINT', 'UBIGINT', 'DOUBLE') then (fields[4] ->> '$')::double end as edited
    from extracted
)
select run_id, post_id, community, created_ts, ingested_at, title, selftext, score, num_comments, author, post_url,
       texts[1] as flair, texts[2] as first_tag, texts[3] as thumbnail_url,
       case when edited % 1 = 0 and edited between -62135596800 and 253402300799
            then make_timestamp(edited::bigint * 1000000) end as edited_at
from typed
