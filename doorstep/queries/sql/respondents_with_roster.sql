WITH records AS MATERIALIZED {{decoded_records}}
SELECT r.module, r.record_id, h.record_id AS roster_record_id, r.survey, r.hh1, r.hh2, r.ln,
       h.answer['hl4'] AS hl4, h.answer['hl6'] AS hl6, h.answer['hh6'] AS hh6,
       count(h.record_id) OVER (PARTITION BY r.module, r.record_id) AS roster_matches
FROM records r
LEFT JOIN records h ON h.module = 'hl' AND h.person = r.person
WHERE r.module <> 'hl'
