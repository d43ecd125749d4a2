-- The rejected lines.
SELECT line_id, file_name, line_no, reason, line_text
FROM @loading/judged_lines
WHERE reason IS NOT NULL
