WITH records AS MATERIALIZED {{decoded_records}}, items(item, rounds, hl, wm, mn) AS (VALUES
    ('ever', [3], 'ed2', 'wm10', NULL),
    ('ever', [4, 5], 'ed3', 'wb3', 'mwb3'),
    ('ever', [6], 'ed4', 'wb5', 'mwb5'),
    ('level', [3], 'ed3', 'wm11', NULL),
    ('level', [4, 5], 'ed4a', 'wb4', 'mwb4'),
    ('level', [6], 'ed5', 'wb6a', 'mwb6')
), pairs AS (
    SELECT r.survey, r.module, item, h.record_id AS partner, h.answer[hl] AS on_roster,
           r.answer[if(r.module = 'wm', wm, mn)] AS own
    FROM records r
    JOIN items ON list_contains(rounds, r.round)
    LEFT JOIN records h ON h.module = 'hl' AND h.person = r.person
    WHERE r.module <> 'hl'
)
SELECT survey, module, item, count(*) AS compared,
       count(*) FILTER (partner IS NULL) AS no_roster_row,
       count(*) FILTER (partner IS NOT NULL AND on_roster IS NULL) AS roster_blank,
       count(*) FILTER (own <> on_roster) AS different,
       (no_roster_row + roster_blank + different) / compared AS rate
FROM pairs
WHERE own IS NOT NULL
GROUP BY survey, module, item
