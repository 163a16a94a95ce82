WITH asked(module, rounds, age_var, reading_var, ever_var) AS (VALUES
    ('wm', [3], 'wb2', 'wm14', 'wm10'),
    ('wm', [4, 5], 'wb2', 'wb7', 'wb3'),
    ('wm', [6], 'wb2', 'wb14', 'wb5'),
    ('mn', [3], 'mwb2', NULL, NULL),
    ('mn', [4, 5], 'mwb2', 'mwb7', 'mwb3'),
    ('mn', [6], 'mwb2', 'mwb14', 'mwb5')
)
SELECT r.module, record_id, survey, hh1, hh2, ln,
       CASE WHEN code[age_var] BETWEEN 15 AND 49 THEN code[age_var] END AS age,
       CASE WHEN code[reading_var] IN (1, 2, 3) THEN code[reading_var] = 3 END AS literate,
       CASE WHEN code[ever_var] IN (1, 2) THEN code[ever_var] = 1 END AS ever_attended,
       CASE WHEN isfinite(r.weight) AND r.weight > 0 THEN r.weight END AS weight
FROM {{decoded_records}} r
JOIN asked a ON a.module = r.module AND list_contains(rounds, round)
