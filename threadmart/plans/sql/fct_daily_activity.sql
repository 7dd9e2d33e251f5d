with posts as {{posts_clean}}
select * from {{fact_of_posts}}
order by date_day desc nulls last, posts_count desc
