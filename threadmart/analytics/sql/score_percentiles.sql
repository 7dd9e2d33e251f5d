select post_id, community, score, cume_dist() over (partition by community order by score) as percentile,
       median(score) over (partition by community) as community_median
from {{archived_posts}}
where score is not null
