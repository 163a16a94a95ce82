WITH firsts AS (
    SELECT module, record_id, survey, hh1, hh2, ln, weight, code['hh6'] AS hh6,
           code['hl6'] BETWEEN 6 AND 17 AS is_child,
           code[CASE round WHEN 3 THEN 'ed4' WHEN 6 THEN 'ed9' ELSE 'ed5' END] AS in_school
    FROM {{decoded_records}}
    WHERE round BETWEEN 3 AND 6 AND hh1 IS NOT NULL AND hh2 IS NOT NULL AND ln IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY module, survey, hh1, hh2, ln ORDER BY record_id) = 1
)
SELECT survey, hh1, hh2, count(*) FILTER (module = 'hl') AS members,
       first(if(hh6 = 1, 'town', 'countryside') ORDER BY ln) FILTER (hh6 IN (1, 2)) AS area,
       first(f.weight ORDER BY ln)
           FILTER (module = 'hl' AND isfinite(f.weight) AND f.weight > 0) AS weight,
       count(*) FILTER (is_child) AS children,
       count(*) FILTER (is_child AND in_school = 1) AS children_in_school,
       count(literate) AS tested, count(*) FILTER (literate) AS readers
FROM firsts f
LEFT JOIN (SELECT module, record_id, literate FROM {{harmonised_literacy}}) USING (module, record_id)
GROUP BY survey, hh1, hh2
