-- The accepted rows, ten seconds apart: training rows in the past and test rows in the future.
SELECT
    * EXCLUDE (line_id, source_type, n),
    TIMESTAMP '2022-12-07 12:33:20' AS created,
    if(source_type = 'train',
       created - INTERVAL 2 MONTH - to_seconds(10 * n),
       created + INTERVAL 2 YEAR + to_seconds(10 * n)) AS event_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY source_type ORDER BY line_id) AS n
      FROM @loading/accepted_rows)
