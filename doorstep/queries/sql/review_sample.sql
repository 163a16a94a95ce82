SELECT survey,
       row_number() OVER (
           PARTITION BY survey ORDER BY sha256(concat(woman_record_id, ':', roster_record_id))
       )::INT AS draw,
       woman_record_id, roster_record_id, ed4a, wb4,
       count(*) OVER (PARTITION BY survey) AS disagreements
FROM {{consistency_report}}
QUALIFY draw <= 5
