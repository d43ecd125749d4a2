-- Merging deliveries must give what one pass over all payments gives.
SELECT
    sk_id_curr, instal_count, instal_num_instalment_version_nunique, instal_dpd_max,
    instal_dpd_mean, instal_dpd_sum, instal_amt_payment_min, instal_amt_payment_max,
    instal_amt_payment_mean, instal_amt_payment_sum, instal_amt_payment_std
FROM @features/installment_features
