with earlier as (select post_id, community from {{posts_before_increment}}),
later as (select post_id, community from {{posts_clean}}),
gained as (from later except from earlier),
lost as (from earlier except from later)
select d.*,
       (select count(*) from gained where community is not distinct from d.community) as posts_gained,
       (select count(*) from lost where community is not distinct from d.community) as posts_lost
from {{dim_community}} d
