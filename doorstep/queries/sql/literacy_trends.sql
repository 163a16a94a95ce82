WITH dated AS (
    SELECT survey, pieces[1] AS iso, literacy_rate,
           (pieces[3][1:4]::INT + pieces[3][-4:]::INT) / 2 AS mid_year
    FROM (SELECT *, string_split(survey, '_') AS pieces FROM {{literacy_rates}})
    WHERE sex = 'female' AND age_group = 'all' AND len(pieces) = 3
      AND regexp_full_match(pieces[3], '\d{4}(-\d{4})?') AND pieces[3][1:4] <= pieces[3][-4:]
)
SELECT survey, iso, country_name_en AS country, mid_year, literacy_rate,
       lag(survey) OVER in_time AS previous_survey,
       lag(literacy_rate) OVER in_time AS previous_rate,
       mid_year - lag(mid_year) OVER in_time AS years_between
FROM dated LEFT JOIN country_codes ON country_id = iso
WINDOW in_time AS (PARTITION BY iso ORDER BY mid_year, survey)
