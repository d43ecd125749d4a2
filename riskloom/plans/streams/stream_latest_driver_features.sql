-- Each driver's best row.
SELECT * EXCLUDE (rank), event_timestamp + INTERVAL 7 DAY AS expires_at
FROM @retrieval/ranked_figures
QUALIFY rank = max(rank) OVER (PARTITION BY driver_id)
