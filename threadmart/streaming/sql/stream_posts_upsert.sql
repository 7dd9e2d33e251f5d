select * from {{posts_clean}} where post_id is not null
