select file_name, count(*) as line_count,
       count(*) filter (state = 'blank') as blank_lines,
       count(*) filter (state = 'broken') as broken_lines,
       min(line_no) filter (state = 'broken') as first_broken_line,
       broken_lines = 0 as loadable,
       substring(arg_min(line_text, line_no), 1, 500) as preview
from {{checked_lines}}
group by file_name
