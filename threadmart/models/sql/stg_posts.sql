select * exclude (child_index) from {{staged_sightings}}
