SELECT 'taxi_event' AS event_type, * FROM {{bronze_text}}
