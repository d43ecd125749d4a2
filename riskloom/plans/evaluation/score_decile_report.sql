-- Ten equal bands of the sorted scores.
SELECT
    decile,
    count(*) AS applicants,
    sum(target)::BIGINT AS defaults,
    avg(target) AS default_rate,
    min(ext_source_2) AS score_min,
    max(ext_source_2) AS score_max,
    sum(sum(target)) OVER (ORDER BY decile) / nullif(sum(sum(target)) OVER (), 0) AS captured_share
FROM (
    SELECT
        target, ext_source_2,
        (10 * (row_number() OVER (ORDER BY ext_source_2, sk_id_curr) - 1) // count(*) OVER ()
            + 1)::INT AS decile
    FROM application_train
    WHERE target IN (0, 1) AND NOT isnan(ext_source_2)
)
GROUP BY decile
