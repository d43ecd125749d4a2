-- The rank-sum AUC within each kind of employer.
SELECT
    organization_type,
    count(x) FILTER (target = 1) AS positives,
    count(x) FILTER (target = 0) AS negatives,
    (sum(mean_rank) FILTER (target = 1 AND x IS NOT NULL) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT
        *,
        rank() OVER (PARTITION BY organization_type ORDER BY x DESC NULLS LAST)
            + (count(*) OVER (PARTITION BY organization_type, x) - 1) / 2 AS mean_rank
    FROM (SELECT organization_type, target, ext_source_3 AS x FROM application_train
          WHERE organization_type IS NOT NULL AND NOT isnan(ext_source_3))
    WHERE target IN (0, 1)
)
GROUP BY organization_type
