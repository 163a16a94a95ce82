SELECT country, year, iso, count(DISTINCT obs_id) AS observations
FROM {{corrected_citations}}
GROUP BY ALL
