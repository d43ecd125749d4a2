-- Distinct rows per event date, before and after the later delivery.
SELECT
    event_timestamp::DATE AS event_date,
    count(*) FILTER (created IS NULL OR created < TIMESTAMP '2021-04-12') AS rows_before,
    count(*) AS rows_after,
    count(DISTINCT driver_id) AS drivers_after,
    rows_after > rows_before AS rewritten
FROM (SELECT DISTINCT * FROM driver_hourly_stats)
WHERE driver_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY event_date
