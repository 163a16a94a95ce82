WITH pupils AS (
    SELECT survey, weight, answer['ed8a'] AS level, code['ed8b'] AS grade,
           code[if(round = 3, 'ed4', 'ed5')] AS in_school,
           code['ed6a'] > code['ed8a']
               OR (code['ed6a'] = code['ed8a'] AND code['ed6b'] > code['ed8b']) AS moved_up,
           CASE WHEN in_school = 2 THEN 'left'
                WHEN in_school = 1 AND code['ed6a'] BETWEEN 0 AND 6 AND code['ed6b'] BETWEEN 0 AND 96
                THEN if(moved_up, 'promoted', 'repeating') END AS flow
    FROM {{decoded_records}}
    WHERE module = 'hl' AND round BETWEEN 3 AND 5 AND code['ed7'] = 1
      AND code['ed8a'] BETWEEN 0 AND 6 AND code['ed8b'] BETWEEN 0 AND 96
      AND isfinite(weight) AND weight > 0
), grades AS (
    SELECT survey, level, grade, count(*) AS pupils,
           sum(if(flow = 'promoted', weight, 0)) / sum(weight) AS promotion_rate,
           sum(if(flow = 'repeating', weight, 0)) / sum(weight) AS repetition_rate,
           sum(if(flow = 'left', weight, 0)) / sum(weight) AS leaving_rate
    FROM pupils
    WHERE flow IS NOT NULL
    GROUP BY ALL
)
SELECT *, coalesce((
    SELECT product(l.promotion_rate / (l.promotion_rate + l.leaving_rate))
    FROM grades l
    WHERE l.survey = g.survey AND l.level = g.level AND l.grade < g.grade
      AND l.promotion_rate + l.leaving_rate > 0
), 1) AS survival_rate
FROM grades g
