with days as (
    select unnest(generate_series(min(created_ts)::date, max(created_ts)::date, interval 1 day))::date as date_day
    from {{posts_clean}}
)
select date_day, year(date_day) as "year", month(date_day) as "month", day(date_day) as "day",
       dayofweek(date_day) + 1 as day_of_week, dayname(date_day) as day_name,
       weekofyear(date_day) as iso_week, isoyear(date_day) as iso_year,
       strftime(date_day, '%Y-%m') as year_month, isodow(date_day) >= 6 as is_weekend
from days
order by date_day
