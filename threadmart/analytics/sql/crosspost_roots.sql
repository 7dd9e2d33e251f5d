with recursive parents as {{crosspost_parents}},
rooted (post_id, root_post_id, root_community, depth) as (
    select post_id, parent_post_id, parent_community, 1::bigint
    from parents
    where parent_post_id not in (select post_id from parents)
    union all
    select c.post_id, r.root_post_id, r.root_community, r.depth + 1
    from rooted r
    join parents c on c.parent_post_id = r.post_id
)
select post_id, parent_post_id, root_post_id, root_community, depth,
       case when depth is not null then count(*) over (partition by root_post_id) + 1 end as cascade_size
from parents
left join rooted using (post_id)
