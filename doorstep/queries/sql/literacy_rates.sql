SELECT survey, coalesce(own_sex, 'all') AS sex, coalesce(own_group, 'all') AS age_group,
       count(*) AS respondents, sum(weight) AS weight_sum,
       sum(if(literate, weight, 0)) / sum(weight) AS literacy_rate
FROM (
    SELECT *, if(module = 'wm', 'female', 'male') AS own_sex,
           if(age < 25, '15-24', '25-49') AS own_group
    FROM {{harmonised_literacy}}
    WHERE age IS NOT NULL AND literate IS NOT NULL AND weight IS NOT NULL
)
GROUP BY survey, CUBE (own_sex, own_group)
