-- The data lines of each file, by what becomes of them.
SELECT file_name, coalesce(reason, 'accepted') AS reason, count(*) AS lines
FROM @loading/judged_lines
GROUP BY ALL
