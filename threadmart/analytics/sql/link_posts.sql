select *, split_part(split_part(lower(url), '#', 1), '?', 1) as link
from {{archived_posts}}
where not is_self and (lower(url) like 'http://%' or lower(url) like 'https://%')
