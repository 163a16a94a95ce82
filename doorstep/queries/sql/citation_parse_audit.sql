SELECT CASE
           WHEN coalesce(o.note, '') = '' THEN 'empty'
           WHEN regexp_full_match(expanded_year, '\d{4}(-\d{4})?')
                AND expanded_year[1:4] <= expanded_year[-4:] THEN 'cited'
           WHEN expanded_year IS NOT NULL THEN 'odd_period'
           WHEN regexp_matches(o.note, '[Hh][Ee][Ll][Ss]') THEN 'missed'
           ELSE 'other_source'
       END AS outcome,
       count(*) AS row_count, count(DISTINCT o.note) AS distinct_notes, min(o.note) AS example
FROM observations o
LEFT JOIN (SELECT DISTINCT note, expanded_year FROM {{citing_observations}}) c ON c.note = o.note
GROUP BY ALL
