SELECT s.iso, s.round, s.year, count(DISTINCT obs_id) AS observations,
       count(DISTINCT indicator_code) AS indicators, max(published_at) AS last_published
FROM {{coded_catalogue}} s
LEFT JOIN {{coded_citations}} o ON o.iso = s.iso AND o.expanded_year = s.year
WHERE s.datasets = 'Available' AND s.iso IS NOT NULL
GROUP BY ALL
