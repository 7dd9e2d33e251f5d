-- Merging the day's envelopes must end where a rebuild does.
select * from {{daily_warehouse_run}}
