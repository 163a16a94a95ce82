WITH records AS MATERIALIZED {{decoded_records}}, surveys AS (
    SELECT survey, CASE
        WHEN NOT list_has_all(list(module), ['hl', 'wm']) THEN 'missing_module'
        WHEN NOT list_has_all(list(module || upper(var)), ['hlED4A', 'wmWB4'])
            THEN 'missing_variable'
        ELSE 'checked'
    END AS status
    FROM (
        SELECT survey, module, var FROM module_variables
        UNION SELECT survey, NULL, NULL FROM roster
        UNION SELECT survey, NULL, NULL FROM women
        UNION SELECT survey, NULL, NULL FROM men
    )
    WHERE regexp_extract(survey, 'HELS\d') = 'HELS5'
    GROUP BY survey
), pairs AS (
    SELECT w.survey, w.answer['wb4'] IS DISTINCT FROM h.answer['ed4a'] AS differs
    FROM records w
    LEFT JOIN records h ON h.module = 'hl' AND h.person = w.person
    WHERE w.module = 'wm' AND w.answer['wb4'] IS NOT NULL
)
SELECT survey, status, if(status = 'checked', count(differs), NULL) AS compared,
       if(status = 'checked', count(*) FILTER (differs), NULL) AS disagreeing
FROM surveys LEFT JOIN pairs USING (survey)
GROUP BY survey, status
