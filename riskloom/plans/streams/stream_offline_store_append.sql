-- Each distinct snapshot with an event time, once.
SELECT DISTINCT * FROM applicant_snapshots WHERE event_timestamp IS NOT NULL
