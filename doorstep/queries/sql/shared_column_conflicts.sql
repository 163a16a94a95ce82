WITH records AS MATERIALIZED {{decoded_records}}, pairs AS (
    SELECT w.survey, upper(name) AS var, h.answer[name] AS on_roster, w.answer[name] AS own
    FROM (SELECT *, unnest(['hh3', 'hh9', 'hh10', 'ed4a']) AS name FROM records) w
    JOIN records h ON h.module = 'hl' AND h.person = w.person
    WHERE w.module = 'wm'
)
SELECT survey, var, count(*) FILTER (on_roster = own) AS agreeing,
       count(*) FILTER (on_roster <> own) AS conflicting,
       count(on_roster) FILTER (own IS NULL) AS roster_only,
       count(own) FILTER (on_roster IS NULL) AS women_only
FROM pairs
GROUP BY ALL
