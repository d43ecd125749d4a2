-- The applicants stored before 2023, with their best live snapshot at the start of 2024.
SELECT
    l.*, s.event_timestamp AS feature_timestamp, s.* EXCLUDE (sk_id_curr, event_timestamp, created)
FROM (SELECT DISTINCT sk_id_curr, TIMESTAMP '2024-01-01' AS event_timestamp
      FROM applicant_snapshots stored
      WHERE stored.event_timestamp < TIMESTAMP '2023-01-01') l
LEFT JOIN applicant_snapshots s
    ON s.sk_id_curr = l.sk_id_curr
    AND s.event_timestamp BETWEEN l.event_timestamp - INTERVAL 3650 DAY AND l.event_timestamp
QUALIFY row_number() OVER (
    PARTITION BY l.sk_id_curr ORDER BY s.event_timestamp DESC, created DESC) = 1
