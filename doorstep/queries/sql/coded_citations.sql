-- The citing observations with their standard country name and its code.
SELECT o.*, coalesce(a.canonical, o.country) AS standard_name, c.country_id AS iso
FROM {{citing_observations}} o
LEFT JOIN country_aliases a ON a.origin = 'notes' AND a.raw_name = o.country
LEFT JOIN country_codes c ON c.country_name_en = coalesce(a.canonical, o.country)
