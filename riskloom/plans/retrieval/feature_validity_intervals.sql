-- Each version lasts until the next one or the end of its lifetime.
SELECT
    sk_id_curr,
    event_timestamp AS valid_from,
    least(lead(event_timestamp) OVER timeline - INTERVAL 1 MICROSECOND,
          event_timestamp + INTERVAL 3650 DAY) AS valid_through,
    lead(event_timestamp) OVER timeline IS NULL AS is_latest,
    * EXCLUDE (sk_id_curr, event_timestamp, change)
FROM @loading/offline_store_upsert
WINDOW timeline AS (PARTITION BY sk_id_curr ORDER BY event_timestamp)
