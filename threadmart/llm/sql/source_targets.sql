-- Each document's words, with the size and the target of its source. The sources that fill up are those
-- with the least room per unit of weight, so the common level is the highest that any such prefix leaves.
with sized as (
    select doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) as size from documents
),
sources as (
    select source, sum(size)::bigint as source_size,
           [5, 2, 1][(row_number() over (order by source nulls last) - 1) % 3 + 1] as weight
    from sized
    group by source
),
levels as (
    select (1.5 * sum(source_size) over () - 2 * coalesce(sum(source_size) over fuller, 0))
           / (sum(weight) over () - coalesce(sum(weight) over fuller, 0)) as level
    from sources
    window fuller as (order by source_size / weight rows between unbounded preceding and 1 preceding)
)
select doc_id, size, source_size, least(2 * source_size, weight * (select max(level) from levels))::double as target
from sized
join sources on sized.source is not distinct from sources.source
