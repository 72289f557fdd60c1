SELECT {{standardised}}
FROM (SELECT *, {{written_forms}} FROM {{silver}})
