WITH records AS MATERIALIZED {{decoded_records}}
SELECT w.record_id AS woman_record_id, h.record_id AS roster_record_id,
       w.survey, w.hh1, w.hh2, w.ln, h.answer['ed3'] AS ed3, h.answer['ed4a'] AS ed4a,
       w.answer['wb3'] AS wb3, w.answer['wb4'] AS wb4, hv.label AS ed4a_label, wv.label AS wb4_label
FROM records w
LEFT JOIN records h ON h.module = 'hl' AND h.person = w.person
LEFT JOIN module_variables hv ON hv.file_id = h.file_id AND upper(hv.var) = 'ED4A'
LEFT JOIN module_variables wv ON wv.file_id = w.file_id AND upper(wv.var) = 'WB4'
WHERE w.module = 'wm' AND w.round = 5
  AND w.survey IN (SELECT survey FROM module_variables WHERE module = 'hl' AND upper(var) = 'ED4A')
  AND w.survey IN (SELECT survey FROM module_variables WHERE module = 'wm' AND upper(var) = 'WB4')
  AND w.answer['wb4'] IS NOT NULL AND w.answer['wb4'] IS DISTINCT FROM h.answer['ed4a']
