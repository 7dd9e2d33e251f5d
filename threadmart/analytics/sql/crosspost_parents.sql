select c.post_id, c.community, min(p.post_id) as parent_post_id, arg_min(p.community, p.post_id) as parent_community
from {{archived_posts}} c
join {{archived_posts}} p on p.permalink = c.url
group by all
