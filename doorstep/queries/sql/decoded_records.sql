-- The records with two maps from variable name: `code` and `answer`. `person` is the whole key.
SELECT *, (survey, hh1, hh2, ln)::VARCHAR AS person
FROM {{person_records}}
JOIN (
    SELECT module, record_id, map_from_entries(list((name, code))) AS code,
           map_from_entries(list((name, answer))) AS answer
    FROM {{stored_answers}}
    GROUP BY module, record_id
) USING (module, record_id)
