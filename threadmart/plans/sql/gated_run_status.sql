with plain as (
    select (select count(*) from {{posts_clean}}) as silver_rows,
           (select count(*) from {{silver_build_and_test}} where not passed) as silver_failed,
           (select count(*) from {{fct_daily_activity}}) as fact_rows,
           (select count(*) from {{gold_build_and_test}} where not passed) as gold_failed
),
complete as (select count(*), 0, count(distinct (created_ts::date, community)), 0 from {{complete_posts}}),
runs (run_name, as_of, builds, silver_rows, silver_failed, fact_rows, gold_failed) as (
    select 'stale', timestamp '2025-01-22', true, * from plain
    union all select 'strict', timestamp '2025-01-20', not exists (from {{typed_elements}} where len(faults) > 0), * from plain
    union all select 'lenient', timestamp '2025-01-20', true, * from plain
    union all select 'quarantine', timestamp '2025-01-20', true, * from complete
),
stages as (
    select run_name, unnest([1, 2, 3, 4, 5])::bigint as stage_no,
           unnest(['freshness', 'build_silver', 'test_silver', 'build_gold', 'test_gold']) as stage,
           unnest([gate.passed, builds, silver_failed = 0, true, gold_failed = 0]) as passes,
           unnest([gate.recent_rows, case when builds then silver_rows end, silver_failed, fact_rows, gold_failed]) as figure
    from runs
    join {{bronze_freshness_gate}} gate using (as_of)
),
judged as (select *, stage_no > min(stage_no) filter (not passes) over (partition by run_name) as skipped from stages)
select run_name, stage_no, stage,
       case when skipped then 'skipped' when passes then 'passed' else 'failed' end as status,
       case when skipped then null else figure end as figure
from judged
