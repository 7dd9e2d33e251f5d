with results as (select * from {{silver_build_and_test}} union all select * from {{gold_build_and_test}}),
models as (
    select 'stg_posts' as model, 'staging' as layer, 'view' as "materialized", count(*) as row_count,
           0::bigint as tests_run, 0::bigint as tests_failed, 0::bigint as failures
    from {{stg_posts}}
    union all
    select model, case model when 'posts_clean' then 'silver' else 'gold' end, 'table', max(rows_tested),
           count(*), count(*) filter (not passed), sum(failures)::bigint
    from results
    group by model
)
select *, sum(tests_failed) over () = 0 as run_passed from models
