with usage as (
    select community, term, count(*) as posts, count(*) over (partition by term) as communities_using
    from {{title_terms}}
    group by community, term
),
weighted as (select *, posts * ln((select count(distinct community) from usage) / communities_using) as weight from usage)
select community, row_number() over (partition by community order by round(weight, 6) desc, term) as place,
       term, posts, communities_using, weight
from weighted
where weight > 0
qualify place <= 10
