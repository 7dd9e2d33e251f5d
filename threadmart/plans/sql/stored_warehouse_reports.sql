-- posts_clean := stored_posts
with loaded as {{bronze_after_load}},
stored_posts as materialized (with posts_raw as (from loaded) select * from {{complete_posts}}),
cells as (
    select 'fct_calendar_trend' as report, to_json(r) as cells from {{fct_calendar_trend}} r
    union all select 'daily_site_activity', to_json(r) from {{daily_site_activity}} r
    union all select 'star_weekend_profile', to_json(r) from {{star_weekend_profile}} r
    union all select 'star_monthly_rollup', to_json(r) from {{star_monthly_rollup}} r
    union all select 'star_weekly_growth', to_json(r) from {{star_weekly_growth}} r
    union all select 'trending_communities', to_json(r) from {{trending_communities}} r
    union all select 'top_posts_per_day', to_json(r) from {{top_posts_per_day}} r
),
numeric as (
    select report, unnest(string_split(names, ' ')) as column_name
    from (values
        ('fct_calendar_trend', 'posts_count posts_dod_change posts_7d_avg posts_vs_7d_avg'),
        ('daily_site_activity', 'active_communities posts total_score total_comments top_share posts_to_date'),
        ('star_weekend_profile', 'active_days calendar_days posts posts_per_day share_of_posts'),
        ('star_monthly_rollup', 'posts total_score total_comments communities'),
        ('star_weekly_growth', 'iso_year iso_week posts previous_posts growth share_of_week'),
        ('trending_communities', 'place posts_count posts_7d_avg posts_vs_7d_avg'),
        ('top_posts_per_day', 'place score num_comments')
    ) listed (report, names)
)
select report, column_name, count(cells) as row_count, count(cells ->> column_name) as filled_rows,
       coalesce(sum(abs((cells ->> column_name)::double)), 0) as abs_total
from numeric
left join cells using (report)
where exists (from loaded where epoch_us(ingested_at) >= (select epoch_us(max(fetched_at)) - 26 * 3600000000 from listing_responses))
group by all
