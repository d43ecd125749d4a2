-- For each lookup, the best of all its candidates and the best of those already loaded.
WITH figures AS MATERIALIZED @retrieval/ranked_figures,
best AS (
    SELECT
        lookup_id,
        max(rank) AS of_all,
        max(rank) FILTER (created IS NULL OR created <= l.event_timestamp) AS of_known
    FROM entity_lookups l
    LEFT JOIN figures f
        ON f.driver_id = l.driver_id
        AND f.event_timestamp BETWEEN l.event_timestamp - INTERVAL 7 DAY AND l.event_timestamp
    GROUP BY lookup_id
)
SELECT
    lookup_id, event_timestamp AS feature_timestamp, created AS feature_created,
    conv_rate, acc_rate, avg_daily_trips, of_all IS DISTINCT FROM of_known AS changed_later
FROM best LEFT JOIN figures ON rank = of_known
