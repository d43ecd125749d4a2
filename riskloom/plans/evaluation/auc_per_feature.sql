-- The rank-sum AUC of each numeric column.
SELECT
    feature,
    count(x) FILTER (target = 1) AS positives,
    count(x) FILTER (target = 0) AS negatives,
    (sum(mean_rank) FILTER (target = 1 AND x IS NOT NULL) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT
        *,
        rank() OVER (PARTITION BY feature ORDER BY x ASC NULLS LAST)
            + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS mean_rank
    FROM (SELECT feature, target, if(feature = 'days_employed', nullif(x, 365243), x) AS x
          FROM @profiling/training_values)
    WHERE target IN (0, 1)
)
GROUP BY feature
