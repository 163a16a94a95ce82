WITH RECURSIVE periods AS (
    SELECT iso, year, bool_or(origin = 'catalogue') AS in_catalogue,
           bool_or(origin = 'notes') AS in_notes, year[1:4] AS opening, year[-4:] AS closing
    FROM (
        SELECT iso, year, 'catalogue' AS origin FROM {{coded_catalogue}}
        UNION ALL
        SELECT iso, year, 'notes' FROM {{cited_holdings}}
    )
    WHERE iso IS NOT NULL AND regexp_full_match(year, '\d{4}(-\d{4})?') AND year[1:4] <= year[-4:]
    GROUP BY iso, year
), linked AS (
    SELECT iso, year, year AS other, opening, closing FROM periods
    UNION
    SELECT l.iso, l.year, p.year, p.opening, p.closing
    FROM linked l
    JOIN periods p ON p.iso = l.iso AND p.opening <= l.closing AND l.opening <= p.closing
)
SELECT iso, year, in_catalogue, in_notes, min(l.opening)::INT AS group_start,
       max(l.closing)::INT AS group_end, count(*) AS group_size
FROM periods JOIN linked l USING (iso, year)
GROUP BY ALL
