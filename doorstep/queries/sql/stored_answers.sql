-- One row per record and answer column: the raw number, its code and its decoded answer.
WITH cells AS (
    SELECT 'hl' AS module, record_id, file_id, survey, name, raw
    FROM roster UNPIVOT INCLUDE NULLS (raw FOR name IN (
        COLUMNS(* EXCLUDE (record_id, file_id, survey, hh1, hh2, hl1, hl7, hhweight))))
    UNION ALL
    SELECT 'wm', record_id, file_id, survey, name, raw
    FROM women UNPIVOT INCLUDE NULLS (raw FOR name IN (
        COLUMNS(* EXCLUDE (record_id, file_id, survey, hh1, hh2, ln, wmweight))))
    UNION ALL
    SELECT 'mn', record_id, file_id, survey, name, raw
    FROM men UNPIVOT INCLUDE NULLS (raw FOR name IN (
        COLUMNS(* EXCLUDE (record_id, file_id, survey, hh1, hh2, ln, mnweight))))
)
SELECT c.*, v.value_labels,
       CASE WHEN NOT isnan(raw) AND NOT coalesce(list_contains(v.missing_codes, raw), false)
            THEN raw END AS code,
       [entry.label FOR entry IN v.value_labels IF entry.code = raw][1] AS value_label,
       CASE WHEN code IS NOT NULL THEN coalesce(value_label, printf('%.1f', raw)) END AS answer
FROM cells c
LEFT JOIN module_variables v ON v.file_id = c.file_id AND lower(v.var) = c.name
