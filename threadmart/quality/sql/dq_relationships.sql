select relation, child_value, count(*) as n_rows
from (
    select 'bronze_community' as relation, lower(community) as child_value from posts_raw
    where lower(community) not in (select lower(community) from watchlist)
    union all
    select 'archive_community', lower(community) from post_archive
    where lower(community) not in (select lower(community) from watchlist)
    union all
    select 'crosspost_parent', url from post_archive
    where url like '/%' and url not in (select permalink from post_archive where permalink is not null)
)
where child_value is not null
group by all
