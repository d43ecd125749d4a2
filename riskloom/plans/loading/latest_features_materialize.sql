-- Each driver's best row up to the end of the second run.
SELECT * EXCLUDE (rank), if(event_timestamp <= TIMESTAMP '2021-04-19', 1, 2) AS run
FROM @retrieval/ranked_figures
WHERE event_timestamp <= TIMESTAMP '2021-04-26'
QUALIFY rank = max(rank) OVER (PARTITION BY driver_id)
