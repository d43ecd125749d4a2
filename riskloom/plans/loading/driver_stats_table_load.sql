-- Copying changes nothing.
SELECT * FROM driver_hourly_stats
