SELECT coalesce(array_to_string([concat_ws('=', e.code, e.label) FOR e IN entries], '; '), '')
           AS labels,
       coalesce(array_to_string(codes, '; '), '') AS missing,
       count(*) AS variables, count(DISTINCT lower(var)) AS names,
       count(DISTINCT file_id) AS files, count(DISTINCT survey) AS surveys
FROM (SELECT *, list_sort(value_labels) AS entries, list_sort(missing_codes) AS codes
      FROM module_variables)
GROUP BY entries, codes
