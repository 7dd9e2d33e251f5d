with staged as {{staged_sightings}}
select * from {{latest_of_staged}}
