WITH texts AS (
    SELECT nullif(regexp_extract(survey, 'HELS\d'), '') AS round, module, upper(var) AS var,
           entry.code AS code, entry.label AS label, count(DISTINCT file_id) AS uses
    FROM (SELECT *, unnest(value_labels) AS entry FROM module_variables)
    GROUP BY ALL
)
SELECT round, module, var, code, sum(uses)::BIGINT AS files, count(*) AS labels,
       first(label ORDER BY uses DESC, label) AS usual_label, max(uses) AS usual_files
FROM texts
GROUP BY ALL
HAVING count(*) > 1
