WITH uncoded AS (
    SELECT country, count(*) AS surveys,
           CASE WHEN country LIKE '% (%)'
                THEN regexp_extract(country, '(?s)^(.*) \((.*)\)$', ['parent', 'area']) END AS parts
    FROM (
        SELECT DISTINCT country, round, year FROM {{coded_catalogue}}
        WHERE datasets = 'Available' AND country IS NOT NULL AND iso IS NULL
    )
    GROUP BY country
)
SELECT country, parts.area AS area, c.country_id AS parent_iso, surveys
FROM uncoded
LEFT JOIN country_aliases a ON a.origin = 'catalogue' AND a.raw_name = parts.parent
LEFT JOIN country_codes c ON c.country_name_en = coalesce(a.canonical, parts.parent)
