-- Each model's rows, last day and total score.
select 'stg_posts' as model, count(*) as row_count, max(created_ts)::date as last_day,
       coalesce(sum(score), 0)::bigint as total_score
from {{stg_posts}}
union all select 'posts_clean', count(*), max(created_ts)::date, coalesce(sum(score), 0)::bigint from {{posts_clean}}
union all select 'dim_date', count(*), max(date_day), null from {{dim_date}}
union all select 'dim_community', count(*), max(last_seen_date), null from {{dim_community}}
union all select 'fct_daily_activity', count(*), max(date_day), coalesce(sum(total_score), 0)::bigint
          from {{fct_daily_activity}}
