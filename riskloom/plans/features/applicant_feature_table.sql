-- The headline columns of the wide table: every block left-joined to the application form.
WITH credits AS @features/bureau_features,
earlier AS @features/previous_application_features
SELECT
    sk_id_curr, target, new_credit_to_annuity_ratio,
    buro.days_credit_mean AS buro_days_credit_mean,
    buro.days_credit_var AS buro_days_credit_var,
    buro.amt_credit_sum_debt_sum AS buro_amt_credit_sum_debt_sum,
    buro.amt_annuity_max AS buro_amt_annuity_max,
    buro.months_balance_min_min AS buro_months_balance_min_min,
    buro.months_balance_max_max AS buro_months_balance_max_max,
    buro.months_balance_size_sum AS buro_months_balance_size_sum,
    active.amt_credit_sum_sum AS active_amt_credit_sum_sum,
    active.months_balance_size_mean AS active_months_balance_size_mean,
    closed.days_credit_var AS closed_days_credit_var,
    closed.amt_credit_sum_sum AS closed_amt_credit_sum_sum,
    prev.amt_annuity_mean AS prev_amt_annuity_mean,
    prev.app_credit_perc_max AS prev_app_credit_perc_max,
    prev.cnt_payment_sum AS prev_cnt_payment_sum,
    approved.amt_credit_max AS approved_amt_credit_max,
    approved.days_decision_mean AS approved_days_decision_mean,
    refused.app_credit_perc_mean AS refused_app_credit_perc_mean,
    refused.cnt_payment_sum AS refused_cnt_payment_sum,
    pos_months_balance_max, pos_sk_dpd_mean, pos_count, instal_num_instalment_version_nunique,
    instal_dpd_max, instal_dbd_std, instal_payment_perc_mean, instal_payment_perc_var,
    instal_payment_diff_min, instal_amt_payment_sum, instal_count, cc_amt_balance_mean,
    cc_amt_balance_var, cc_amt_drawings_atm_current_sum, cc_sk_dpd_max, cc_count
FROM @features/application_features
LEFT JOIN (FROM credits WHERE segment = 'buro') buro USING (sk_id_curr)
LEFT JOIN (FROM credits WHERE segment = 'active') active USING (sk_id_curr)
LEFT JOIN (FROM credits WHERE segment = 'closed') closed USING (sk_id_curr)
LEFT JOIN (FROM earlier WHERE segment = 'prev') prev USING (sk_id_curr)
LEFT JOIN (FROM earlier WHERE segment = 'approved') approved USING (sk_id_curr)
LEFT JOIN (FROM earlier WHERE segment = 'refused') refused USING (sk_id_curr)
LEFT JOIN @features/pos_cash_features USING (sk_id_curr)
LEFT JOIN @features/installment_features USING (sk_id_curr)
LEFT JOIN (
    SELECT
        sk_id_curr,
        max(cc_amt_balance) FILTER (statistic = 'mean') AS cc_amt_balance_mean,
        max(cc_amt_balance) FILTER (statistic = 'var') AS cc_amt_balance_var,
        max(cc_amt_drawings_atm_current) FILTER (statistic = 'sum')
            AS cc_amt_drawings_atm_current_sum,
        max(cc_sk_dpd) FILTER (statistic = 'max') AS cc_sk_dpd_max,
        max(cc_count) AS cc_count
    FROM @features/credit_card_features
    GROUP BY sk_id_curr
) USING (sk_id_curr)
