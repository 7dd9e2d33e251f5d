with posts as (select * from {{archived_posts}} where created_ts is not null)
select * exclude (posts_dod_change, posts_7d_avg, posts_vs_7d_avg) from {{fact_of_posts}}
