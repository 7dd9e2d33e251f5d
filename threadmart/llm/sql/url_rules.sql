-- Each page's host and path, and the longest rule that fits them.
with rules (rule_host, rule_path) as (
    values ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
),
rests as (
    select page_id,
           case when contains(url, '://') then split_part(split_part(url[strpos(url, '://') + 3:], '#', 1), '?', 1)
                else '' end as rest
    from pages
),
parts as (
    select page_id,
           translate(split_part(rest, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
           rest[length(split_part(rest, '/', 1)) + 1:] as path
    from rests
)
select page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) as rule
from parts
left join rules on ends_with('.' || host, '.' || rule_host) and starts_with(path, rule_path)
group by all
