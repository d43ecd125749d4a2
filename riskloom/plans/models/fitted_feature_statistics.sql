-- Fill value and bounds of each numeric column over the labelled applications.
SELECT
    feature,
    count(x) AS present,
    count(*) - count(x) AS missing,
    least(greatest(coalesce(nullif(avg(x), 'NaN'), 0), -1e11), 1e11) AS fill,
    least(greatest(coalesce(min(x), 0), -1e11), 1e11) AS low,
    least(greatest(coalesce(max(x), 0), -1e11), 1e11) AS high,
    low = high AS is_constant
FROM @profiling/training_values
WHERE target IN (0, 1)
GROUP BY feature
