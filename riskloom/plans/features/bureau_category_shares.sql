-- Shares of credit categories, and unweighted means of each credit's shares of monthly statuses.
WITH credits AS (FROM bureau WHERE sk_id_curr IS NOT NULL),
statuses AS (
    SELECT
        sk_id_bureau, coalesce(status, 'nan') AS category,
        count(*) / sum(count(*)) OVER (PARTITION BY sk_id_bureau) AS share
    FROM bureau_balance
    GROUP BY sk_id_bureau, category
), reported AS (
    SELECT sk_id_curr, count(*) AS reported_credits
    FROM credits SEMI JOIN bureau_balance USING (sk_id_bureau)
    GROUP BY sk_id_curr
)
SELECT
    sk_id_curr, column_name, coalesce(value, 'nan') AS category,
    count(*) / sum(count(*)) OVER (PARTITION BY sk_id_curr, column_name) AS share
FROM credits UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (credit_active, credit_currency, credit_type))
GROUP BY sk_id_curr, column_name, category
UNION ALL
SELECT sk_id_curr, 'status', category, sum(share) / max(reported_credits)
FROM credits JOIN statuses USING (sk_id_bureau) JOIN reported USING (sk_id_curr)
GROUP BY sk_id_curr, category
