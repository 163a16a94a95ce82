WITH surveys AS (
    SELECT survey, count(DISTINCT file_id) AS files, list(upper(var)) AS held,
           string_agg(DISTINCT module, ',' ORDER BY module) AS modules
    FROM module_variables
    GROUP BY survey
)
SELECT survey, files, files >= 2 AS mergeable, modules, count(*)::INT AS wanted,
       (count(*) FILTER (list_contains(held, name)))::INT AS found,
       coalesce(string_agg(name, ',' ORDER BY name) FILTER (NOT list_contains(held, name)), '')
           AS lacking
FROM surveys
JOIN {{wanted_names}} ON round::VARCHAR = regexp_extract(survey, 'HELS(\d)', 1)
GROUP BY survey, files, modules
