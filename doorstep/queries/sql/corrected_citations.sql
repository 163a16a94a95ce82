-- The observations that cite a survey by the corrected rule.
WITH parsed AS (
    SELECT obs_id, loaded_at, unnest(regexp_extract(note,
        '^[\s\v]*([^\s\v].*?)[\s\v]+HELS[\s\v]+(\d{4})(?:[-–/](\d{4}|\d{2}))?(?:\D|$)',
        ['cited_name', 'opening', 'closing']))
    FROM observations
), completed AS (
    SELECT *, CASE length(closing)
        WHEN 0 THEN opening
        WHEN 4 THEN closing
        ELSE printf('%02d', opening[1:2]::INT + (closing < opening[3:4])::INT) || closing
    END AS full_end
    FROM parsed
    WHERE opening <> ''
)
SELECT obs_id, loaded_at, coalesce(a.canonical, cited_name) AS country, c.country_id AS iso,
       CASE WHEN full_end = opening THEN opening ELSE opening || '-' || full_end END AS year
FROM completed
LEFT JOIN country_aliases a ON a.origin = 'notes' AND a.raw_name = cited_name
LEFT JOIN country_codes c ON c.country_name_en = coalesce(a.canonical, cited_name)
