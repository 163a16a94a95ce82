-- The catalogue with each row's standard country name and its code.
SELECT s.*, coalesce(a.canonical, s.country) AS standard_name, c.country_id AS iso
FROM survey_catalogue s
LEFT JOIN country_aliases a ON a.origin = 'catalogue' AND a.raw_name = s.country
LEFT JOIN country_codes c ON c.country_name_en = coalesce(a.canonical, s.country)
