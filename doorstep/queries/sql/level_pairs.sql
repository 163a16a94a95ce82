-- The pairs of a woman and a roster row in rounds 4 and 5 that both have a school level.
WITH records AS MATERIALIZED {{decoded_records}}
SELECT w.survey, h.answer['ed4a'] AS ed4a, w.answer['wb4'] AS wb4, w.code['hh3'] AS interviewer
FROM records w
JOIN records h ON h.module = 'hl' AND h.person = w.person
WHERE w.module = 'wm' AND w.round IN (4, 5) AND ed4a IS NOT NULL AND wb4 IS NOT NULL
