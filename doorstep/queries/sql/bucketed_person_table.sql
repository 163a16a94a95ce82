SELECT * FROM {{person_table}}
