-- Each lookup paired with all live snapshots of its applicant, of which the best stays.
SELECT
    lookup_id, l.sk_id_curr, l.event_timestamp,
    s.event_timestamp AS feature_timestamp, s.* EXCLUDE (sk_id_curr, event_timestamp, created)
FROM entity_lookups l
LEFT JOIN applicant_snapshots s
    ON s.sk_id_curr = l.sk_id_curr
    AND s.event_timestamp BETWEEN l.event_timestamp - INTERVAL 3650 DAY AND l.event_timestamp
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY s.event_timestamp DESC, created DESC) = 1
