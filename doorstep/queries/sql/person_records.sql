-- The ids, keys and weights of the records of all three modules.
SELECT *, try_cast(regexp_extract(survey, 'HELS(\d)', 1) AS INT) AS round,
       CASE WHEN NOT isnan(raw_weight) THEN raw_weight END AS weight
FROM (
    SELECT 'hl' AS module, record_id, file_id, survey, hh1, hh2, hl1 AS ln, hl7,
           hhweight AS raw_weight
    FROM roster
    UNION ALL
    SELECT 'wm', record_id, file_id, survey, hh1, hh2, ln, NULL, wmweight FROM women
    UNION ALL
    SELECT 'mn', record_id, file_id, survey, hh1, hh2, ln, NULL, mnweight FROM men
)
