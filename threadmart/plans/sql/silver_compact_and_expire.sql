-- What readers get; what storage holds depends on the layout.
select unnest(['merged', 'maintained', 'repeated']) as moment, *
from (
    select count(*) as live_rows, coalesce(sum(score), 0)::bigint as total_score,
           coalesce(sum(strlen(concat(title, selftext))), 0)::bigint as text_bytes
    from {{posts_clean}}
)
