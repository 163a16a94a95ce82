-- The figures that publishing adds to the indicator database, without their arbitrary ids.
WITH periods AS (
    SELECT *, try_cast(left(year, 4) AS INT) AS first_year, try_cast(right(year, 4) AS INT) AS last_year
    FROM (
        SELECT DISTINCT survey, split_part(survey, '_', 1) AS iso, split_part(survey, '_', 3) AS year
        FROM {{person_records}}
        WHERE len(string_split(survey, '_')) = 3
        UNION ALL
        SELECT NULL, iso, year FROM {{corrected_holdings}}
    )
    WHERE regexp_full_match(year, '[0-9]{4}(-[0-9]{4})?') AND first_year <= last_year
), uncited AS (
    SELECT survey, country_name_en || ' HELS ' || year || '.' AS note
    FROM periods s
    JOIN country_codes ON country_id = iso
    WHERE survey IS NOT NULL AND NOT EXISTS (
        FROM periods c
        WHERE c.survey IS NULL AND c.iso = s.iso
          AND c.first_year <= s.last_year AND s.first_year <= c.last_year
    )
), areas AS (
    SELECT survey, hh1, hh2, ln, first(code['hh6'] ORDER BY record_id) AS area
    FROM {{decoded_records}}
    WHERE module = 'hl'
    GROUP BY ALL
), grouped AS (
    SELECT survey, note, literate, weight, unnest([
        'ALL', if(module = 'wm', 'F', 'M'), CASE area WHEN 1 THEN 'TOWN' WHEN 2 THEN 'RURAL' END
    ]) AS name
    FROM {{harmonised_literacy}}
    JOIN uncited USING (survey)
    LEFT JOIN areas USING (survey, hh1, hh2, ln)
    WHERE age IS NOT NULL AND literate IS NOT NULL AND weight IS NOT NULL
)
SELECT survey, 'READ.ADULT.' || name AS indicator_code,
       100 * sum(if(literate, weight, 0)) / sum(weight) AS obs_value, count(*) AS respondents, note
FROM grouped
WHERE name IS NOT NULL
GROUP BY ALL
