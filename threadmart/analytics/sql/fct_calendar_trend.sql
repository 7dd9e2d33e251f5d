with fact as {{placed_fact}},
grid as (
    select community, unnest(generate_series(min(date_day), (select max(date_day) from fact), interval 1 day))::date as date_day
    from fact
    group by community
),
daily as (select date_day, community, coalesce(posts_count, 0) as posts_count from grid left join fact using (date_day, community))
select * from {{trends_of_daily}}
