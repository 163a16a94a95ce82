WITH sources AS (
    SELECT 'catalogue' AS origin, country, standard_name
    FROM {{coded_catalogue}} WHERE datasets = 'Available'
    UNION ALL
    SELECT 'notes', country, standard_name FROM {{coded_citations}}
), staged AS (
    SELECT origin, 'before' AS stage, country FROM sources
    UNION ALL
    SELECT origin, 'after', standard_name FROM sources
)
SELECT origin, stage, country, count(*) AS row_count
FROM staged
WHERE NOT EXISTS (SELECT 1 FROM country_codes WHERE country_name_en = country)
GROUP BY ALL
