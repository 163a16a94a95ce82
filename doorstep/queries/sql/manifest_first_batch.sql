SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS row_no,
       iso || '_' || round || '_' || year AS filename, link
FROM download_list
ORDER BY line_no
LIMIT 25
