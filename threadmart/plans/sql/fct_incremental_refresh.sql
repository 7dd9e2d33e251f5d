with earlier as (with posts as {{posts_before_increment}} select * from {{fact_of_posts}})
select f.*,
       case when e.posts_count is null then 'inserted'
            when e.posts_count = f.posts_count and e.total_score is not distinct from f.total_score
                 and e.total_comments is not distinct from f.total_comments then 'kept'
            else 'updated' end as change_kind
from {{fct_daily_activity}} f
left join earlier e on e.date_day is not distinct from f.date_day and e.community is not distinct from f.community
