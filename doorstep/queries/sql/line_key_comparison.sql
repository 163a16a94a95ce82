WITH records AS MATERIALIZED {{decoded_records}}
SELECT w.survey, count(DISTINCT w.record_id) AS women_rows,
       count(DISTINCT w.record_id) FILTER (h.ln = w.ln) AS matched_hl1,
       count(DISTINCT w.record_id) FILTER (h.hl7 = w.ln) AS matched_hl7,
       count(DISTINCT w.record_id) FILTER (h.ln = w.ln AND h.answer['ed4a'] = w.answer['wb4'])
           AS agreeing_hl1,
       count(DISTINCT w.record_id) FILTER (h.hl7 = w.ln AND h.answer['ed4a'] = w.answer['wb4'])
           AS agreeing_hl7,
       if(agreeing_hl7 > agreeing_hl1, 'HL7', 'HL1') AS better_key
FROM records w
LEFT JOIN records h ON h.module = 'hl' AND h.survey = w.survey AND h.hh1 = w.hh1 AND h.hh2 = w.hh2
WHERE w.module = 'wm' AND w.round IN (4, 5)
GROUP BY w.survey
