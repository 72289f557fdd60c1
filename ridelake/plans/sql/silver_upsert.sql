{{current_rides}}
