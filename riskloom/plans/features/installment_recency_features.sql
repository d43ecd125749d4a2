-- Payment features of three overlapping periods.
WITH payments AS @features/payment_measures
SELECT *
FROM (SELECT DISTINCT sk_id_curr FROM payments WHERE sk_id_curr IS NOT NULL)
LEFT JOIN (
    SELECT
        sk_id_curr,
        count(*) AS last180_count,
        max(dpd)::DOUBLE AS last180_dpd_max,
        nullif(avg(dpd), 'NaN') AS last180_dpd_mean,
        nullif(coalesce(sum(amt_payment), 0)::DOUBLE, 'NaN') AS last180_amt_payment_sum,
        nullif(coalesce(sum(amt_instalment), 0)::DOUBLE, 'NaN') AS last180_amt_instalment_sum
    FROM payments
    WHERE days_instalment BETWEEN -180 AND 0
    GROUP BY sk_id_curr
) USING (sk_id_curr)
LEFT JOIN (
    SELECT
        sk_id_curr,
        count(*) AS last365_count,
        max(dpd)::DOUBLE AS last365_dpd_max,
        nullif(avg(dpd), 'NaN') AS last365_dpd_mean,
        nullif(coalesce(sum(amt_payment), 0)::DOUBLE, 'NaN') AS last365_amt_payment_sum,
        nullif(coalesce(sum(amt_instalment), 0)::DOUBLE, 'NaN') AS last365_amt_instalment_sum
    FROM payments
    WHERE days_instalment BETWEEN -365 AND 0
    GROUP BY sk_id_curr
) USING (sk_id_curr)
LEFT JOIN (
    SELECT
        sk_id_curr,
        count(*) AS last730_count,
        max(dpd)::DOUBLE AS last730_dpd_max,
        nullif(avg(dpd), 'NaN') AS last730_dpd_mean,
        nullif(coalesce(sum(amt_payment), 0)::DOUBLE, 'NaN') AS last730_amt_payment_sum,
        nullif(coalesce(sum(amt_instalment), 0)::DOUBLE, 'NaN') AS last730_amt_instalment_sum
    FROM payments
    WHERE days_instalment BETWEEN -730 AND 0
    GROUP BY sk_id_curr
) USING (sk_id_curr)
