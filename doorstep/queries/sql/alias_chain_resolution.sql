WITH RECURSIVE walk AS (
    SELECT origin, raw_name, canonical AS reached, [raw_name] AS passed FROM country_aliases
    UNION ALL
    SELECT w.origin, w.raw_name, a.canonical, list_append(w.passed, w.reached)
    FROM walk w
    JOIN country_aliases a ON a.origin = w.origin AND a.raw_name = w.reached
    WHERE NOT list_contains(w.passed, w.reached)
), ends AS (
    SELECT w.* FROM walk w
    ANTI JOIN country_aliases a ON a.origin = w.origin AND a.raw_name = w.reached
)
SELECT origin, raw_name, reached AS final_name, len(passed)::INT AS hops, country_id AS iso,
       CASE WHEN reached IS NULL THEN 'loop'
            WHEN country_id IS NULL THEN 'no_code'
            ELSE 'resolved' END AS state
FROM country_aliases
LEFT JOIN ends USING (origin, raw_name)
LEFT JOIN country_codes ON country_name_en = reached
