with early as (from posts_raw where ingested_at is null or ingested_at < timestamptz '2025-01-13 00:00:00+00'),
earlier as materialized (with posts_raw as (from early) from {{model_figures}}),
later as materialized {{model_figures}}
select 'first_build' as moment, * from earlier
union all select 'bronze_appended', * from earlier where model <> 'stg_posts'
union all select 'bronze_appended', * from later where model = 'stg_posts'
union all select 'second_build', * from later
