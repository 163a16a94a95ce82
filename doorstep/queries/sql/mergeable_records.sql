-- The records of surveys that can be merged, with only what is wanted in their round.
SELECT module, record_id, survey, hh1, hh2, ln, person,
       map_from_entries(
           [e FOR e IN map_entries(answer) IF list_contains(wanted, upper(e.key))]) AS answer,
       CASE WHEN module <> 'mn' OR list_contains(wanted, 'MNWEIGHT') THEN weight END AS weight
FROM {{decoded_records}}
JOIN (SELECT round, list(name) AS wanted FROM {{wanted_names}} GROUP BY round) USING (round)
WHERE survey IN (
    SELECT survey FROM module_variables GROUP BY survey HAVING count(DISTINCT file_id) >= 2
)
