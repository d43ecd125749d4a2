-- Lookups by what they find and by its age.
WITH figures AS @retrieval/ranked_figures,
found AS (
    SELECT l.driver_id, l.event_timestamp AS asked, max(f.event_timestamp) AS newest
    FROM entity_lookups l
    LEFT JOIN figures f ON f.driver_id = l.driver_id AND f.event_timestamp <= l.event_timestamp
    GROUP BY lookup_id, l.driver_id, l.event_timestamp
)
SELECT
    CASE WHEN driver_id IS NULL OR asked IS NULL THEN 'invalid'
         WHEN driver_id NOT IN (SELECT driver_id FROM figures) THEN 'unknown_driver'
         WHEN newest IS NULL THEN 'too_early'
         WHEN newest < asked - INTERVAL 7 DAY THEN 'expired'
         ELSE 'served' END AS outcome,
    coalesce((epoch_us(asked) - epoch_us(newest)) // 86400000000, -1)::INT AS age_days,
    count(*) AS lookups,
    count(DISTINCT driver_id) AS drivers
FROM found
GROUP BY outcome, age_days
