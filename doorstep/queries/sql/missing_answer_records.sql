WITH records AS MATERIALIZED (FROM {{decoded_records}} WHERE module = 'wm' AND round = 5)
SELECT record_id, survey, hh1, hh2, ln, raw_wb3,
       answer['hh3'] AS hh3, answer['hh9'] AS hh9, answer['hh10'] AS hh10, answer['ed4a'] AS ed4a,
       answer['wm7'] AS wm7, answer['wb2'] AS wb2, answer['wb3'] AS wb3, answer['wb4'] AS wb4,
       answer['wb5'] AS wb5, answer['wb7'] AS wb7, weight AS wmweight
FROM records
JOIN (SELECT record_id, if(isnan(wb3), NULL, wb3) AS raw_wb3 FROM women) USING (record_id)
WHERE person IN (SELECT person FROM records WHERE answer['wb3'] IS NULL)
