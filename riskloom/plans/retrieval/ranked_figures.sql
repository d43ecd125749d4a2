-- The hourly figures that a lookup can find; of two rows of a driver, the higher rank is served.
SELECT
    *,
    row_number() OVER (
        ORDER BY event_timestamp, created NULLS FIRST, conv_rate NULLS FIRST, acc_rate NULLS FIRST,
                 avg_daily_trips NULLS FIRST) AS rank
FROM driver_hourly_stats
WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL
