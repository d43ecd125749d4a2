-- Statistics across the twelve averages that describe each home.
WITH cells AS (
    SELECT sk_id_curr, nullif(value, 'NaN') AS x, x - avg(x) OVER (PARTITION BY sk_id_curr) AS d
    FROM application_train UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS('_avg')))
    WHERE NOT contains(measure, 'years_')
)
SELECT
    sk_id_curr,
    count(x)::INT AS present,
    nullif(coalesce(sum(x), 0), 'NaN') AS row_sum,
    if(present = 12, nullif(product(x), 'NaN'), NULL) AS row_product,
    nullif(avg(x), 'NaN') AS row_mean,
    CASE WHEN present < 2 OR bool_or(isinf(x)) THEN NULL
         WHEN min(x) = max(x) THEN 0
         ELSE sqrt(sum(d ^ 2) / (present - 1)) END AS row_std,
    CASE WHEN present < 4 OR bool_or(isinf(x)) THEN NULL
         WHEN min(x) = max(x) THEN 0
         ELSE (present * (present + 1) * (present - 1) * sum(d ^ 4) / sum(d ^ 2) ^ 2
               - 3 * (present - 1) ^ 2) / ((present - 2) * (present - 3)) END AS row_kurtosis
FROM cells
GROUP BY sk_id_curr
