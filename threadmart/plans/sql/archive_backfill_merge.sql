with silver as {{posts_clean}},
winners as (
    select null::varchar as run_id, a.post_id, a.community, a.created_ts, a.ingested_at,
           nullif(regexp_replace(a.title, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') as title,
           nullif(regexp_replace(a.selftext, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') as selftext,
           a.score, a.num_comments, a.author, 'https://www.forum.example' || a.url as post_url,
           case when s.post_id is null then 'inserted' else 'updated' end as action
    from {{archived_posts}} a
    left join silver s on s.post_id = a.post_id
    where s.ingested_at is null or a.ingested_at > s.ingested_at
)
select * from winners
union all
select silver.*, 'kept' from silver anti join winners using (post_id)
