WITH answers AS (
    SELECT survey, module, answer FROM {{stored_answers}}
    WHERE regexp_extract(survey, 'HELS\d') = 'HELS5'
      AND (module = 'hl' AND name = 'ed4a' OR module = 'wm' AND name = 'wb4')
)
SELECT survey, answer AS category, bool_or(module = 'hl') AS in_roster,
       bool_or(module = 'wm') AS in_women
FROM (FROM answers WHERE answer IS NOT NULL UNION SELECT survey, 'none', 'Missing' FROM answers)
GROUP BY ALL
