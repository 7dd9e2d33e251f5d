with pairs as (
    select unnest(['community', 'title', 'selftext', 'post_url']) as column_name,
           unnest([community, title, selftext, url]) as legacy,
           unnest([lower(community),
                   nullif(regexp_replace(title, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''),
                   nullif(regexp_replace(selftext, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''),
                   'https://www.forum.example' || url]) as staged,
           true as is_pair
    from {{posts_silver_legacy}}
)
select column_name, count(is_pair) as rows_compared,
       count(is_pair) filter (legacy is not distinct from staged) as unchanged,
       count(is_pair) filter (legacy is not null and staged is null) as nulled,
       count(is_pair) filter (legacy <> staged) as rewritten
from (values ('community'), ('title'), ('selftext'), ('post_url')) names (column_name)
left join pairs using (column_name)
group by column_name
