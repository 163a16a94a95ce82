WITH listed AS (
    SELECT DISTINCT standard_name AS country, round, year, iso
    FROM {{coded_catalogue}} WHERE datasets = 'Available'
), cited AS {{corrected_holdings}}
SELECT 'catalogue_only' AS side, country, round, year, iso
FROM listed ANTI JOIN cited USING (iso, year)
UNION ALL
SELECT 'cited_only', country, NULL, year, iso
FROM cited ANTI JOIN listed USING (iso, year)
