-- All hourly figures, by driver and event date.
SELECT
    driver_id,
    event_timestamp::DATE AS event_date,
    count(*) AS readings,
    max(event_timestamp) AS last_event,
    nullif(avg(if(isnan(conv_rate), NULL, conv_rate)), 'NaN') AS conv_rate_mean,
    nullif(avg(if(isnan(acc_rate), NULL, acc_rate)), 'NaN') AS acc_rate_mean,
    max(avg_daily_trips) AS trips_max
FROM driver_hourly_stats
WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY driver_id, event_date
