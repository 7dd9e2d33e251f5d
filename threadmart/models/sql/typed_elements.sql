-- Every element of every listing, typed, with the names of its uncastable fields.
with elements as (
    select run_id, ingested_at, source, community,
           generate_subscripts(children, 1) - 1 as child_index, unnest(children) as child
    from {{bronze_pages}}
),
extracted as (
    select *, json_extract(child, ['$.data.id', '$.data.title', '$.data.selftext', '$.data.author',
                                   '$.data.permalink', '$.data.url', '$.data.score', '$.data.num_comments',
                                   '$.data.created_utc', '$.data.is_self']) as fields
    from elements
),
scalars as (
    select *,
           [case when json_type(f) not in ('OBJECT', 'ARRAY') then f ->> '$' end for f in fields] as texts,
           [case when json_type(f) = 'DOUBLE'
                 then case when (f ->> '$')::double % 1 = 0 then try_cast((f ->> '$')::double as bigint) end
                 when regexp_full_match(f ->> '$', '[+-]?[0-9]+') then try_cast(f ->> '$' as bigint)
            end for f in fields[7:9]] as numbers
    from extracted
),
typed as (
    select run_id, ingested_at, source, community, child_index, texts,
           texts[1] as post_id, texts[2] as title, texts[3] as selftext, texts[4] as author,
           texts[5] as permalink, texts[6] as url, numbers[1] as score, numbers[2] as num_comments,
           case lower(texts[10]) when 'true' then true when 'false' then false end as is_self,
           case when numbers[3] between -62135596800 and 253402300799
                then make_timestamp(numbers[3] * 1000000) end as created_ts
    from scalars
)
select * exclude (texts),
       [f for f in [case when texts[7] is not null and score is null then 'score' end,
                    case when texts[8] is not null and num_comments is null then 'num_comments' end,
                    case when texts[9] is not null and created_ts is null then 'created_utc' end,
                    case when texts[10] is not null and is_self is null then 'is_self' end]
        if f is not null] as faults
from typed
