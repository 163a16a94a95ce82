WITH people AS MATERIALIZED {{person_table}}
SELECT * FROM people
WHERE survey = (SELECT survey FROM people GROUP BY survey ORDER BY count(*) DESC, survey LIMIT 1)
