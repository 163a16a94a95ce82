WITH sampled AS (
    SELECT survey, module, hh1, sum(weight) AS weight, sum(if(literate, weight, 0)) AS literate
    FROM {{harmonised_literacy}}
    WHERE hh1 IS NOT NULL AND literate IS NOT NULL AND weight IS NOT NULL
    GROUP BY survey, module, hh1
), replicates AS (
    SELECT survey, module, sum(literate) OVER whole / sum(weight) OVER whole AS rate,
           sum(literate) OVER rest / sum(weight) OVER rest AS rate_without
    FROM sampled
    WINDOW whole AS (PARTITION BY survey, module), rest AS (
        PARTITION BY survey, module
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
), errors AS (
    SELECT survey, module, count(*) AS clusters, min(rate) AS literacy_rate,
           sqrt((count(*) - 1) / count(*) * sum((rate - rate_without) ** 2)) AS spread
    FROM replicates
    GROUP BY survey, module
)
SELECT survey, module, clusters, literacy_rate, if(spread < 1e-9, 0, spread) AS standard_error
FROM errors
