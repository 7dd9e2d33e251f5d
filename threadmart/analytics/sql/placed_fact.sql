select * from {{fct_daily_activity}} where date_day is not null and community is not null
