-- One row per post and distinct term of its title.
select distinct post_id, community, created_ts, unnest(regexp_extract_all(lower(title), '[\pL\p{Nd}]{3,}')) as term
from {{archived_posts}}
