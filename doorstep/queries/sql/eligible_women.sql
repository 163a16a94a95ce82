-- The roster's women aged 15 to 49. `done` is null for those without a women's record.
WITH records AS MATERIALIZED (FROM {{decoded_records}} WHERE round BETWEEN 3 AND 6)
SELECT h.*, done
FROM records h
LEFT JOIN (
    SELECT survey, hh1, hh2, ln,
           count(*) FILTER (code[if(round = 6, 'wm17', 'wm7')] = 1) > 0 AS done
    FROM records
    WHERE module = 'wm'
    GROUP BY survey, hh1, hh2, ln
) USING (survey, hh1, hh2, ln)
WHERE module = 'hl' AND code['hl4'] = 2 AND code['hl6'] BETWEEN 15 AND 49
