SELECT {{ride_fields}} FROM {{bronze}}
