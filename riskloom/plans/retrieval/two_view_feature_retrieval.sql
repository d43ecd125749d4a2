-- The answers of both views, side by side.
SELECT
    lookup_id, driver_id, sk_id_curr, d.event_timestamp,
    conv_rate, avg_daily_trips, target, flag_own_car, flag_own_realty
FROM @retrieval/driver_training_set d JOIN @streams/stream_lookup_enrichment USING (lookup_id)
