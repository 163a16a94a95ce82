-- The observations that cite a survey by the standing rule, with country and year as written.
SELECT * EXCLUDE (pieces), pieces[1] AS country, pieces[3] AS year,
       CASE WHEN contains(pieces[3], '-20') THEN pieces[3]
            ELSE replace(pieces[3], '-', '-20') END AS expanded_year
FROM (
    SELECT *, string_split(regexp_extract(note,
        '^([\pL\pN_]+[\s\v\pZ\x1c-\x1f\x85]+HELS[\s\v\pZ\x1c-\x1f\x85]'
        || '\p{Nd}+[^\pL\pN_]*\p{Nd}+)[^\pL\pN_]', 1), ' ') AS pieces
    FROM observations
)
WHERE len(pieces) >= 3
