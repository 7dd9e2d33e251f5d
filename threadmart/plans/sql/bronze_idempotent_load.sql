with lines as (
    select file_name, line_no, state, case when state = 'valid' then run_id end as run_id
    from {{checked_lines}}
    where state <> 'blank'
)
select file_name, line_no,
       case when state = 'broken' then 'rejected'
            when known.copies is not null then 'known'
            when row_number() over (partition by run_id order by file_name, line_no) = 1 then 'inserted'
            else 'repeated' end as action,
       run_id, case when state = 'valid' then coalesce(known.copies, 1) end as bronze_copies
from lines
left join (select run_id, count(*) as copies from posts_raw group by run_id) known using (run_id)
