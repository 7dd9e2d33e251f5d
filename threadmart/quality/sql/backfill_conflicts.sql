with archived as (
    select * replace (nullif(regexp_replace(title, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') as title,
                      nullif(regexp_replace(selftext, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '') as selftext),
           'https://www.forum.example' || url as post_url
    from {{archived_posts}}
),
shared as (
    select to_json(s) as silver, to_json(a) as archive, s.ingested_at is null or a.ingested_at > s.ingested_at as wins
    from {{posts_clean}} s join archived a on s.post_id = a.post_id
),
compared as (
    select column_name, wins, silver ->> column_name as ours, archive ->> column_name as theirs
    from unnest(['community', 'created_ts', 'author', 'post_url', 'title', 'selftext', 'score', 'num_comments'])
         names(column_name)
    left join shared on true
)
select column_name, count(wins) as shared_posts,
       count(*) filter (ours is distinct from theirs) as differing,
       count(*) filter (ours is distinct from theirs and wins) as overwritten,
       count(*) filter (ours is not null and theirs is null and wins) as blanked
from compared
group by column_name
