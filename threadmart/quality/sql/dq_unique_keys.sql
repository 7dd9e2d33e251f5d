select table_name, column_name, key_value, count(*) as n_rows
from (
    select 'posts_raw' as table_name, 'run_id' as column_name, run_id as key_value from posts_raw
    union all select 'post_archive', 'post_id', post_id from post_archive
    union all select 'watchlist', 'community', community from watchlist
)
where key_value is not null
group by all
having count(*) > 1
