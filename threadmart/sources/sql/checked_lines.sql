-- Every batch line with its state and, where it has them, its bronze columns.
with documents as (
    select *, case when json_valid(line_text) then line_text end as document from batch_lines
),
fields as (
    select file_name, line_no::bigint as line_no, line_text, document,
           document ->> '$.run_id' as run_id,
           case when regexp_full_match(document ->> '$.ingested_at',
                                       '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                then try_cast(document ->> '$.ingested_at' as timestamptz) at time zone 'UTC' end as ingested_at,
           document ->> '$.source' as source, document ->> '$.community' as community,
           nullif((document -> '$.params')::varchar, 'null') as params,
           nullif((document -> '$.raw_response')::varchar, 'null') as raw_response,
           case when json_type(document, '$.raw_response.data.children') = 'ARRAY'
                then json_array_length(document, '$.raw_response.data.children')::bigint end as child_count
    from documents
)
select * exclude (document),
       case when regexp_full_match(line_text, '[ \t\r\n]*') then 'blank'
            when json_type(document, '$.run_id') = 'VARCHAR'
                 and coalesce(json_type(document, '$.source'), 'NULL') in ('VARCHAR', 'NULL')
                 and coalesce(json_type(document, '$.community'), 'NULL') in ('VARCHAR', 'NULL')
                 and (coalesce(json_type(document, '$.ingested_at'), 'NULL') = 'NULL' or ingested_at is not null)
            then 'valid' else 'broken' end as state
from fields
