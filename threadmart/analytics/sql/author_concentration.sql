with members as (
    select community, author, count(*) as written, written / sum(written) over (partition by community) as part
    from {{archived_posts}}
    where author <> '[deleted]'
    group by community, author
)
select community, sum(written)::bigint as posts, count(*) as authors, count(*) filter (written = 1) as one_time_authors,
       first(author order by written desc, author) as top_author, max(part) as top_author_share,
       1 / sum(part * part) as effective_authors
from members
group by community
