-- The same pairing as for training, with one time for all lookups.
SELECT
    lookup_id, l.driver_id, l.event_timestamp, label_driver_reported_satisfaction,
    f.event_timestamp AS feature_timestamp, conv_rate, acc_rate, avg_daily_trips
FROM (SELECT * REPLACE (TIMESTAMP '2021-04-26' AS event_timestamp) FROM entity_lookups) l
LEFT JOIN @retrieval/ranked_figures f
    ON f.driver_id = l.driver_id
    AND f.event_timestamp BETWEEN l.event_timestamp - INTERVAL 7 DAY AND l.event_timestamp
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY rank DESC) = 1
