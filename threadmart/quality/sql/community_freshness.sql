select w.community, max(b.ingested_at) as last_ingested_at,
       count(distinct b.run_id) filter (b.ingested_at >= timestamp '2025-01-20' - interval 26 hour) as recent_envelopes,
       case when recent_envelopes > 0 then 'fresh' when last_ingested_at is null then 'never' else 'stale' end as status
from (select distinct lower(community) as community from watchlist where is_active) w
left join {{bronze_pages}} b on lower(b.community) = w.community
group by w.community
