-- Each numeric column of the new applicants against the training applicants'.
WITH train AS (
    SELECT feature, avg((x IS NULL)::INT) AS gaps, avg(x) AS mean, min(x) AS low, max(x) AS high
    FROM (SELECT feature, if(feature = 'days_employed', nullif(x, 365243), x) AS x
          FROM @profiling/training_values)
    GROUP BY feature
)
SELECT
    feature,
    gaps AS train_missing_share,
    avg((x IS NULL)::INT) AS test_missing_share,
    nullif(mean, 'NaN') AS train_mean,
    nullif(avg(x), 'NaN') AS test_mean,
    count(*) FILTER (x < low) AS test_below,
    count(*) FILTER (x > high) AS test_above
FROM (SELECT feature, if(feature = 'days_employed', nullif(x, 365243), x) AS x
      FROM @profiling/scoring_values)
JOIN train USING (feature)
GROUP BY feature, gaps, mean
