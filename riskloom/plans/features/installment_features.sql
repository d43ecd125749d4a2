-- Payment behaviour per applicant.
SELECT
    sk_id_curr,
    count(DISTINCT num_instalment_version) AS instal_num_instalment_version_nunique,
    max(dpd)::DOUBLE AS instal_dpd_max,
    nullif(avg(dpd), 'NaN') AS instal_dpd_mean,
    nullif(coalesce(sum(dpd), 0)::DOUBLE, 'NaN') AS instal_dpd_sum,
    min(dpd)::DOUBLE AS instal_dpd_min,
    if(bool_or(isinf(dpd)), NULL, stddev(dpd) FILTER (isfinite(dpd))) AS instal_dpd_std,
    max(dbd)::DOUBLE AS instal_dbd_max,
    nullif(avg(dbd), 'NaN') AS instal_dbd_mean,
    nullif(coalesce(sum(dbd), 0)::DOUBLE, 'NaN') AS instal_dbd_sum,
    min(dbd)::DOUBLE AS instal_dbd_min,
    if(bool_or(isinf(dbd)), NULL, stddev(dbd) FILTER (isfinite(dbd))) AS instal_dbd_std,
    max(payment_perc)::DOUBLE AS instal_payment_perc_max,
    nullif(avg(payment_perc), 'NaN') AS instal_payment_perc_mean,
    if(bool_or(isinf(payment_perc)), NULL, var_samp(payment_perc) FILTER (isfinite(payment_perc)))
        AS instal_payment_perc_var,
    min(payment_perc)::DOUBLE AS instal_payment_perc_min,
    if(bool_or(isinf(payment_perc)), NULL, stddev(payment_perc) FILTER (isfinite(payment_perc)))
        AS instal_payment_perc_std,
    max(payment_diff)::DOUBLE AS instal_payment_diff_max,
    nullif(avg(payment_diff), 'NaN') AS instal_payment_diff_mean,
    if(bool_or(isinf(payment_diff)), NULL, var_samp(payment_diff) FILTER (isfinite(payment_diff)))
        AS instal_payment_diff_var,
    min(payment_diff)::DOUBLE AS instal_payment_diff_min,
    if(bool_or(isinf(payment_diff)), NULL, stddev(payment_diff) FILTER (isfinite(payment_diff)))
        AS instal_payment_diff_std,
    max(amt_instalment)::DOUBLE AS instal_amt_instalment_max,
    nullif(avg(amt_instalment), 'NaN') AS instal_amt_instalment_mean,
    nullif(coalesce(sum(amt_instalment), 0)::DOUBLE, 'NaN') AS instal_amt_instalment_sum,
    min(amt_instalment)::DOUBLE AS instal_amt_instalment_min,
    if(bool_or(isinf(amt_instalment)), NULL,
       stddev(amt_instalment) FILTER (isfinite(amt_instalment)))
        AS instal_amt_instalment_std,
    min(amt_payment)::DOUBLE AS instal_amt_payment_min,
    max(amt_payment)::DOUBLE AS instal_amt_payment_max,
    nullif(avg(amt_payment), 'NaN') AS instal_amt_payment_mean,
    nullif(coalesce(sum(amt_payment), 0)::DOUBLE, 'NaN') AS instal_amt_payment_sum,
    if(bool_or(isinf(amt_payment)), NULL, stddev(amt_payment) FILTER (isfinite(amt_payment)))
        AS instal_amt_payment_std,
    max(days_entry_payment)::DOUBLE AS instal_days_entry_payment_max,
    nullif(avg(days_entry_payment), 'NaN') AS instal_days_entry_payment_mean,
    nullif(coalesce(sum(days_entry_payment), 0)::DOUBLE, 'NaN') AS instal_days_entry_payment_sum,
    if(bool_or(isinf(days_entry_payment)), NULL,
       stddev(days_entry_payment) FILTER (isfinite(days_entry_payment)))
        AS instal_days_entry_payment_std,
    count(*) AS instal_count
FROM @features/payment_measures
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
