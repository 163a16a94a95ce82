WITH records AS (
    SELECT 'hl' AS module, survey, hh1, hh2, hl1 AS ln, r::VARCHAR AS content
    FROM (SELECT * EXCLUDE (record_id, file_id) FROM roster) r
    UNION ALL
    SELECT 'wm', survey, hh1, hh2, ln, r::VARCHAR
    FROM (SELECT * EXCLUDE (record_id, file_id) FROM women) r
    UNION ALL
    SELECT 'mn', survey, hh1, hh2, ln, r::VARCHAR
    FROM (SELECT * EXCLUDE (record_id, file_id) FROM men) r
), people AS (
    SELECT survey, module, hh1 IS NOT NULL AND hh2 IS NOT NULL AND ln IS NOT NULL AS whole,
           count(*) AS copies,
           count(DISTINCT regexp_replace(content, ': -?nan', ': NULL', 'g')) AS versions
    FROM records
    GROUP BY survey, module, hh1, hh2, ln
)
SELECT survey, module, sum(copies)::BIGINT AS records,
       sum(if(whole, 0, copies))::BIGINT AS incomplete_keys,
       count(*) FILTER (whole AND copies > 1) AS repeated_keys,
       sum(if(whole, copies - 1, 0))::BIGINT AS surplus_rows,
       count(*) FILTER (whole AND versions > 1) AS conflicting_keys
FROM people
GROUP BY ALL
