WITH surveys AS (
    SELECT region, round, iso, year, bool_or(datasets = 'Available') AS is_available
    FROM {{coded_catalogue}}
    WHERE region IS NOT NULL AND round IS NOT NULL AND year IS NOT NULL AND iso IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT *, is_available AND EXISTS (
        SELECT 1 FROM {{cited_holdings}} h WHERE h.iso = s.iso AND h.year = s.year
    ) AS is_cited
    FROM surveys s
)
SELECT region, round, count(*) AS listed, count(*) FILTER (is_available) AS available,
       count(*) FILTER (is_cited) AS cited, cited / nullif(available, 0) AS cited_share
FROM judged
GROUP BY CUBE (region, round)
