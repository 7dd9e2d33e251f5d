with posts as {{posts_clean}},
results (test_name, column_name, failures) as (
    select 'not_null', 'post_id', count(*) - count(post_id) from posts
    union all select 'not_null', 'community', count(*) - count(community) from posts
    union all select 'not_null', 'ingested_at', count(*) - count(ingested_at) from posts
    union all select 'unique', 'post_id', count(*) from (select 1 from posts group by post_id having count(post_id) > 1)
)
select 'posts_clean' as model, test_name, column_name, (select count(*) from posts) as rows_tested,
       failures, failures = 0 as passed
from results
