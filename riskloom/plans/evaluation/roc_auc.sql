-- The AUC from the rank sum of the positives, tied scores sharing their mean rank.
SELECT
    count(x) FILTER (target = 1) AS positives,
    count(x) FILTER (target = 0) AS negatives,
    (sum(mean_rank) FILTER (target = 1 AND x IS NOT NULL) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT
        *,
        rank() OVER (ORDER BY x DESC NULLS LAST)
            + (count(*) OVER (PARTITION BY x) - 1) / 2 AS mean_rank
    FROM (SELECT target, if(isnan(ext_source_2), NULL, ext_source_2) AS x FROM application_train)
    WHERE target IN (0, 1)
)
