with audiences as (
    select *, count(*) over (partition by community) as authors
    from (select distinct community, author from {{archived_posts}} where author <> '[deleted]')
)
select a.community as community_a, b.community as community_b, a.authors as authors_a, b.authors as authors_b,
       count(*) as shared_authors, count(*) / (a.authors + b.authors - count(*)) as jaccard
from audiences a
join audiences b on a.author = b.author and a.community < b.community
group by 1, 2, 3, 4
having count(*) >= 4
