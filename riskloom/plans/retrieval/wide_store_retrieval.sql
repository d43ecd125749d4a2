-- The stored rows come back unchanged. None expires while there are under 31 million.
SELECT
    sk_id_curr,
    TIMESTAMP '2022-10-07 12:33:20' - to_seconds(10 * row_number() OVER (ORDER BY sk_id_curr))
        AS feature_timestamp,
    target, amt_credit, buro_amt_credit_sum_mean, prev_amt_credit_max,
    pos_count, instal_count, cc_count
FROM @features/training_forms LEFT JOIN @features/history_totals USING (sk_id_curr)
