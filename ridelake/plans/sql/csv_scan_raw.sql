SELECT * FROM {{bronze_text}}
