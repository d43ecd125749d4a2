-- Payments per loan, then loans per applicant.
SELECT
    sk_id_curr,
    count(*) AS applications,
    count(payments) AS loans_with_payments,
    avg(payments) AS payments_mean,
    avg(dpd_max) AS dpd_max_mean,
    avg(late_share) AS late_share_mean,
    max(late_share) AS late_share_max,
    nullif(sum(paid), 'NaN') AS paid_sum
FROM previous_application
LEFT JOIN (
    SELECT sk_id_prev, count(*) AS payments, max(dpd) AS dpd_max,
           avg((dpd > 0)::INT) AS late_share, coalesce(sum(amt_payment), 0) AS paid
    FROM @features/payment_measures
    GROUP BY sk_id_prev
) USING (sk_id_prev)
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
