WITH first_lines AS (
    SELECT iso || '_' || round || '_' || year AS survey, line_no, link
    FROM download_list
    QUALIFY row_number() OVER (PARTITION BY survey ORDER BY line_no) = 1
)
SELECT survey, line_no, link, sha256,
       first(survey) OVER (PARTITION BY sha256 ORDER BY line_no) AS first_survey,
       count(*) OVER (PARTITION BY sha256) AS surveys
FROM {{fetch_archives}}
JOIN first_lines USING (survey)
JOIN host_responses ON url = final_url
WHERE outcome = 'ok' AND starts_with(hex(body), '504B0304')
