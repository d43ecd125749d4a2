-- Each file's header against the first one delivered.
SELECT
    file_name,
    count(*) FILTER (line_no > 0) AS data_lines,
    CASE WHEN count(*) FILTER (line_no = 0) = 0 THEN 'missing'
         WHEN count(*) FILTER (line_no = 0 AND line_text != first_header) = 0 THEN 'same'
         ELSE 'different' END AS header
FROM (SELECT *, arg_min(line_text, line_id) FILTER (line_no = 0) OVER () AS first_header
      FROM feature_file_lines)
GROUP BY file_name
