with elements as (select ingested_at, unnest(children) as child from (select distinct * from {{bronze_pages}})),
posts as (select ingested_at, child -> '$.data' as data from elements where json_type(child, '$.data') = 'OBJECT'),
fields as (select ingested_at, unnest(json_keys(data)) as field, unnest(json_type(data, '$.*')) as kind from posts)
select field,
       case kind when 'VARCHAR' then 'string' when 'BIGINT' then 'number' when 'UBIGINT' then 'number'
                 when 'DOUBLE' then 'number' else lower(kind) end as json_type,
       count(*) as occurrences, count(*) / (select count(*) from posts) as share,
       min(ingested_at)::date as first_day, max(ingested_at)::date as last_day
from fields
group by 1, 2
