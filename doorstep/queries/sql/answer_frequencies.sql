SELECT *, records / sum(records) OVER (PARTITION BY survey, module, var) AS share
FROM (
    SELECT survey, module, upper(name) AS var, answer, count(*) AS records
    FROM {{stored_answers}}
    WHERE len(value_labels) > 0
    GROUP BY ALL
)
