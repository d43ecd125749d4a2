-- Point-in-time retrieval from only the rows that were loaded within six hours.
SELECT
    lookup_id, l.driver_id, l.event_timestamp, label_driver_reported_satisfaction,
    if(rank IS NULL, 'no_features', 'served') AS status,
    f.event_timestamp AS feature_timestamp, conv_rate, acc_rate, avg_daily_trips
FROM entity_lookups l
LEFT JOIN @retrieval/ranked_figures f
    ON f.driver_id = l.driver_id
    AND f.event_timestamp BETWEEN l.event_timestamp - INTERVAL 7 DAY AND l.event_timestamp
    AND (created IS NULL OR created <= f.event_timestamp + INTERVAL 6 HOUR)
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY rank DESC) = 1
