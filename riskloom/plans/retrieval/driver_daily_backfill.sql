-- Each midnight paired with all rows of the week before it, of which each driver's best stays.
SELECT
    driver_id, midnight::DATE AS as_of_date, event_timestamp AS feature_timestamp,
    conv_rate, acc_rate, avg_daily_trips
FROM generate_series(TIMESTAMP '2021-03-16', TIMESTAMP '2021-05-03', INTERVAL 1 DAY) days(midnight)
JOIN @retrieval/ranked_figures ON event_timestamp BETWEEN midnight - INTERVAL 7 DAY AND midnight
QUALIFY rank = max(rank) OVER (PARTITION BY driver_id, midnight)
