-- The stream must end with what one pass over all payments gives.
SELECT
    sk_id_curr, instal_count, instal_dpd_max, instal_dpd_mean, instal_dpd_sum, instal_dpd_std,
    instal_dbd_max, instal_dbd_mean, instal_amt_payment_min, instal_amt_payment_max,
    instal_amt_payment_mean, instal_amt_payment_sum, instal_amt_payment_std,
    instal_days_entry_payment_max
FROM @features/installment_features
