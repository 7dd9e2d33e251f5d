with posts as materialized {{posts_clean}},
fact as materialized {{fact_of_posts}},
early as (from posts_raw where ingested_at is null or ingested_at < timestamptz '2025-01-13 00:00:00+00'),
days as materialized (with posts_raw as (from early) from {{dim_date}}),
communities as materialized (with posts_raw as (from early) from {{dim_community}}),
results (model, test_name, column_name, origin, failures) as (
    select 'posts_clean', 'not_null', 'post_id', 'standard', count(*) - count(post_id) from posts
    union all select 'posts_clean', 'not_null', 'community', 'standard', count(*) - count(community) from posts
    union all select 'posts_clean', 'not_null', 'ingested_at', 'standard', count(*) - count(ingested_at) from posts
    union all select 'posts_clean', 'unique', 'post_id', 'standard', count(*)
              from (select 1 from posts group by post_id having count(post_id) > 1)
    union all select 'dim_date', 'not_null', 'date_day', 'standard', count(*) - count(date_day) from days
    union all select 'dim_date', 'unique', 'date_day', 'standard', count(*)
              from (select 1 from days group by date_day having count(date_day) > 1)
    union all select 'dim_community', 'not_null', 'community', 'standard', count(*) - count(community) from communities
    union all select 'dim_community', 'unique', 'community', 'standard', count(*)
              from (select 1 from communities group by community having count(community) > 1)
    union all select 'fct_daily_activity', 'not_null', 'date_day', 'standard', count(*) - count(date_day) from fact
    union all select 'fct_daily_activity', 'not_null', 'community', 'standard', count(*) - count(community) from fact
    union all select 'fct_daily_activity', 'not_null', 'posts_count', 'standard', count(*) - count(posts_count) from fact
    union all select 'fct_daily_activity', 'unique_combination', 'date_day,community', 'standard', count(*)
              from (select 1 from fact group by date_day, community having count(*) > 1)
    union all select 'fct_daily_activity', 'relationships', 'date_day', 'standard', count(date_day)
              from fact anti join days using (date_day)
    union all select 'fct_daily_activity', 'relationships', 'community', 'standard', count(community)
              from fact anti join communities using (community)
    union all select 'posts_clean', 'not_null', 'author', 'declared', count(*) - count(author) from posts
    union all select 'posts_clean', 'unique', 'post_url', 'declared', count(*)
              from (select 1 from posts group by post_url having count(post_url) > 1)
    union all select 'posts_clean', 'unique_combination', 'community,title', 'declared', count(*)
              from (select 1 from posts group by community, title having count(*) > 1)
    union all select 'posts_clean', 'relationships', 'community', 'declared', count(community)
              from posts anti join communities using (community)
    union all select 'fct_daily_activity', 'not_null', 'total_score', 'declared', count(*) - count(total_score) from fact
)
select model, test_name, column_name, origin,
       case model when 'posts_clean' then (select count(*) from posts)
                  when 'dim_date' then (select count(*) from days)
                  when 'dim_community' then (select count(*) from communities)
                  else (select count(*) from fact) end as rows_tested,
       failures, failures = 0 as passed
from results
