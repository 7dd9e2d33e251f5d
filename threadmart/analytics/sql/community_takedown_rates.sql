with gone as (
    select * from {{archive_visits}}
    where selftext in ('[removed]', '[deleted]')
    qualify row_number() over (partition by post_id order by ingested_at, snapshot_id) = 1
)
select p.community, strftime(p.created_ts, '%Y-%m') as year_month, count(*) as posts,
       count(*) filter (gone.selftext = '[removed]') as removed,
       count(*) filter (gone.selftext = '[deleted]') as deleted,
       count(gone.post_id) filter (p.selftext not in ('[removed]', '[deleted]')) as restored,
       count(gone.post_id) / count(*) as takedown_share,
       avg((epoch_us(gone.ingested_at) - epoch_us(p.created_ts)) / 3.6e9) as avg_hours_until_noticed
from {{archived_posts}} p
left join gone on gone.post_id = p.post_id
where p.created_ts is not null
group by 1, 2
