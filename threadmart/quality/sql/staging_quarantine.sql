-- Without raw_value, whose form is free.
select run_id, -1::bigint as child_index, 'raw_response' as field,
       case when raw_response is null then 'missing'
            when json_valid(raw_response) then 'no_children' else 'invalid_json' end as reason,
       community
from {{bronze_pages}}
where children is null
union
select run_id, child_index, unnest(faults), 'uncastable', community from {{typed_elements}}
