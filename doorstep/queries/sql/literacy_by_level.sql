WITH members AS (
    SELECT survey, hh1, hh2, ln,
           answer[CASE round WHEN 3 THEN 'ed3' WHEN 6 THEN 'ed5' ELSE 'ed4a' END] AS level
    FROM {{decoded_records}}
    WHERE module = 'hl'
    QUALIFY row_number() OVER (PARTITION BY person ORDER BY record_id) = 1
)
SELECT survey, module, level, count(*) AS respondents,
       sum(if(literate, weight, 0)) / sum(weight) AS literacy_rate,
       sum(weight) / sum(sum(weight)) OVER (PARTITION BY survey, module) AS level_share
FROM {{harmonised_literacy}}
JOIN members USING (survey, hh1, hh2, ln)
WHERE literate IS NOT NULL AND weight IS NOT NULL
GROUP BY survey, module, level
