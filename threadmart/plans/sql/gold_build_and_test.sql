with days as {{dim_date}}, communities as {{dim_community}}, fact as {{fct_daily_activity}},
results (model, test_name, column_name, failures) as (
    select 'dim_date', 'not_null', 'date_day', count(*) - count(date_day) from days
    union all select 'dim_date', 'unique', 'date_day', count(*)
              from (select 1 from days group by date_day having count(date_day) > 1)
    union all select 'dim_community', 'not_null', 'community', count(*) - count(community) from communities
    union all select 'dim_community', 'unique', 'community', count(*)
              from (select 1 from communities group by community having count(community) > 1)
    union all select 'fct_daily_activity', 'not_null', 'date_day', count(*) - count(date_day) from fact
    union all select 'fct_daily_activity', 'not_null', 'community', count(*) - count(community) from fact
    union all select 'fct_daily_activity', 'not_null', 'posts_count', count(*) - count(posts_count) from fact
    union all select 'fct_daily_activity', 'unique_combination', 'date_day,community', count(*)
              from (select 1 from fact group by date_day, community having count(*) > 1)
    union all select 'fct_daily_activity', 'relationships', 'date_day', count(date_day)
              from fact anti join days using (date_day)
    union all select 'fct_daily_activity', 'relationships', 'community', count(community)
              from fact anti join communities using (community)
)
select model, test_name, column_name,
       case model when 'dim_date' then (select count(*) from days)
                  when 'dim_community' then (select count(*) from communities)
                  else (select count(*) from fact) end as rows_tested,
       failures, failures = 0 as passed
from results
