WITH holders AS (
    SELECT survey, hh1, hh2, ln, module, count(*) AS copies FROM {{person_records}} GROUP BY ALL
), people AS (
    SELECT survey, string_agg(module, '+' ORDER BY module) AS modules, product(copies) AS merged
    FROM holders
    GROUP BY survey, hh1, hh2, ln
)
SELECT survey, modules, count(*) AS persons, sum(merged)::BIGINT AS merged_rows
FROM people
GROUP BY ALL
