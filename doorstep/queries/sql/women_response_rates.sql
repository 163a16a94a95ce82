SELECT survey, count(*) AS eligible, count(done) AS with_record,
       count(*) FILTER (done) AS completed, completed / eligible AS response_rate
FROM (SELECT DISTINCT survey, hh1, hh2, ln, done FROM {{eligible_women}})
WHERE hh1 IS NOT NULL AND hh2 IS NOT NULL AND ln IS NOT NULL
GROUP BY survey
