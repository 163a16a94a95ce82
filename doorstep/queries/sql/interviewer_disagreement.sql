WITH rates AS (
    SELECT survey, interviewer, count(*) AS pairs, count(*) FILTER (ed4a <> wb4) AS disagreeing,
           disagreeing / pairs AS rate
    FROM {{level_pairs}}
    WHERE interviewer IS NOT NULL
    GROUP BY survey, interviewer
    HAVING count(*) >= 10
)
SELECT survey,
       row_number() OVER (PARTITION BY survey ORDER BY rate DESC, pairs DESC, interviewer)::INT
           AS place,
       interviewer, pairs, disagreeing, rate
FROM rates
QUALIFY place <= 3
