-- The most recently loaded row of each version, and when its versions were loaded.
SELECT
    *,
    CASE WHEN min(created) OVER version >= TIMESTAMP '2023-01-01' THEN 'inserted'
         WHEN created >= TIMESTAMP '2023-01-01' THEN 'updated'
         ELSE 'kept' END AS change
FROM applicant_snapshots
WHERE event_timestamp IS NOT NULL
WINDOW version AS (PARTITION BY sk_id_curr, event_timestamp)
QUALIFY row_number() OVER (version ORDER BY created DESC) = 1
