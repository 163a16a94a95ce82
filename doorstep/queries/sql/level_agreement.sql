WITH cells AS (
    SELECT survey, ed4a, wb4, count(*) AS n FROM {{level_pairs}} GROUP BY ALL
), totals AS (
    SELECT survey, sum(n)::BIGINT AS pairs, sum(if(ed4a = wb4, n, 0)) AS agreeing,
           first(ed4a ORDER BY n DESC, ed4a, wb4) FILTER (ed4a <> wb4) AS confused_ed4a,
           first(wb4 ORDER BY n DESC, ed4a, wb4) FILTER (ed4a <> wb4) AS confused_wb4
    FROM cells
    GROUP BY survey
), chance AS (
    SELECT survey, sum(if(a.ed4a = b.wb4, a.n * b.n, 0)) AS by_chance
    FROM cells a JOIN cells b USING (survey)
    GROUP BY survey
)
SELECT survey, pairs, agreeing / pairs AS observed, by_chance / (pairs * pairs) AS expected,
       (agreeing * pairs - by_chance) / nullif(pairs * pairs - by_chance, 0) AS kappa,
       confused_ed4a, confused_wb4
FROM totals JOIN chance USING (survey)
