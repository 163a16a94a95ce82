WITH children AS (
    SELECT survey, weight, code['hl4'] AS hl4, code['hh6'] AS hh6,
           code[CASE round WHEN 3 THEN 'ed2' WHEN 6 THEN 'ed4' ELSE 'ed3' END] AS ever,
           code[CASE round WHEN 3 THEN 'ed4' WHEN 6 THEN 'ed9' ELSE 'ed5' END] AS in_school
    FROM {{decoded_records}}
    WHERE module = 'hl' AND round BETWEEN 3 AND 6 AND code['hl6'] BETWEEN 6 AND 17
      AND isfinite(weight) AND weight > 0
)
SELECT survey, if(hl4 = 1, 'male', 'female') AS sex, if(hh6 = 1, 'town', 'countryside') AS area,
       count(*) AS children, sum(weight) AS weight_sum,
       sum(if(in_school = 1, weight, 0)) / sum(weight) AS attendance_rate
FROM children
WHERE hl4 IN (1, 2) AND hh6 IN (1, 2) AND (in_school IN (1, 2) OR ever = 2)
GROUP BY ALL
