WITH RECURSIVE surveys AS (
    SELECT iso || '_' || round || '_' || year AS survey, link
    FROM download_list
    WHERE survey IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY survey ORDER BY line_no) = 1
), requested AS (
    SELECT survey, link AS url, 0 AS hops FROM surveys
    UNION ALL
    SELECT survey, redirect_to, hops + 1
    FROM requested JOIN host_responses USING (url)
    WHERE http_status IN (301, 302, 303, 307, 308) AND redirect_to IS NOT NULL AND hops <= 30
), judged AS (
    SELECT *, CASE WHEN url IS NULL THEN 'no_link'
                   WHEN hops > 30 THEN 'too_many_redirects'
                   WHEN http_status IS NULL THEN 'unreachable'
                   WHEN http_status = 200 THEN 'ok'
                   ELSE 'http_error' END AS outcome
    FROM requested LEFT JOIN host_responses USING (url)
    QUALIFY hops = max(hops) OVER (PARTITION BY survey)
)
SELECT survey, outcome,
       CASE WHEN hops <= 30 THEN url END AS final_url,
       CASE WHEN hops <= 30 AND url IS NOT NULL THEN hops END AS redirects,
       CASE WHEN outcome IN ('ok', 'http_error') THEN http_status END AS http_status,
       CASE WHEN outcome = 'ok' THEN octet_length(coalesce(body, ''::BLOB)) END AS size_bytes,
       CASE WHEN outcome = 'ok' THEN sha256(coalesce(body, ''::BLOB)) END AS sha256
FROM judged
