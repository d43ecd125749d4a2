-- Every payment beside the middle of its applicant's sorted payments.
WITH payments AS @features/payment_measures,
medians AS (
    SELECT
        sk_id_curr,
        nullif((sorted[(len(sorted) + 1) // 2] + sorted[len(sorted) // 2 + 1]) / 2, 'NaN')
            AS applicant_median
    FROM (SELECT sk_id_curr, list(amt_payment ORDER BY amt_payment) AS sorted
          FROM payments WHERE amt_payment IS NOT NULL GROUP BY sk_id_curr)
)
SELECT
    sk_id_prev, sk_id_curr, num_instalment_number, amt_payment, applicant_median,
    nullif(amt_payment / nullif(applicant_median, 0), 'NaN') AS payment_to_median
FROM payments LEFT JOIN medians USING (sk_id_curr)
