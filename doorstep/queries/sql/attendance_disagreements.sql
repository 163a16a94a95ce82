WITH records AS MATERIALIZED {{decoded_records}}
SELECT w.record_id AS woman_record_id, h.record_id AS roster_record_id,
       w.survey, w.hh1, w.hh2, w.ln, h.answer['ed3'] AS ed3, w.answer['wb3'] AS wb3
FROM records w
LEFT JOIN records h ON h.module = 'hl' AND (h.survey, h.hh1, h.hh2, h.hl7)::VARCHAR = w.person
WHERE w.module = 'wm' AND w.round = 5
  AND w.survey IN (SELECT survey FROM module_variables WHERE module = 'hl' AND upper(var) = 'HL7')
  AND w.answer['wb3'] IS NOT NULL AND w.answer['wb3'] IS DISTINCT FROM h.answer['ed3']
