SELECT expanded_year AS year, standard_name AS country, iso
FROM (SELECT DISTINCT year, expanded_year, standard_name, iso FROM {{coded_citations}})
