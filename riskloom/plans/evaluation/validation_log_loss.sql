-- Cross-entropy on the first nine tenths of the labelled rows and on the rest.
SELECT
    split,
    count(score) AS scored,
    count(*) - count(score) AS skipped,
    avg(-ln(if(target = 1, p, 1 - p))) FILTER (score IS NOT NULL) AS log_loss
FROM (
    SELECT
        target,
        if(row_number() OVER (ORDER BY sk_id_curr) <= 9 * count(*) OVER () // 10,
           'train', 'validation') AS split,
        if(isnan(ext_source_2), NULL, ext_source_2) AS score,
        least(greatest(1 - score, 1e-7), 1 - 1e-7) AS p
    FROM application_train
    WHERE target IN (0, 1)
)
GROUP BY split
