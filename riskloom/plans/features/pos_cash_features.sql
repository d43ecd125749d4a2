-- Monthly states of shop and cash loans per applicant.
SELECT
    sk_id_curr,
    max(months_balance)::DOUBLE AS pos_months_balance_max,
    nullif(avg(months_balance), 'NaN') AS pos_months_balance_mean,
    count(*) AS pos_months_balance_size,
    max(sk_dpd)::DOUBLE AS pos_sk_dpd_max,
    nullif(avg(sk_dpd), 'NaN') AS pos_sk_dpd_mean,
    max(sk_dpd_def)::DOUBLE AS pos_sk_dpd_def_max,
    nullif(avg(sk_dpd_def), 'NaN') AS pos_sk_dpd_def_mean,
    avg((name_contract_status IS NOT DISTINCT FROM 'Active')::INT)
        AS pos_name_contract_status_active_mean,
    avg((name_contract_status IS NOT DISTINCT FROM 'Amortized debt')::INT)
        AS pos_name_contract_status_amortized_debt_mean,
    avg((name_contract_status IS NOT DISTINCT FROM 'Approved')::INT)
        AS pos_name_contract_status_approved_mean,
    avg((name_contract_status IS NOT DISTINCT FROM 'Canceled')::INT)
        AS pos_name_contract_status_canceled_mean,
    avg((name_contract_status IS NOT DISTINCT FROM 'Completed')::INT)
        AS pos_name_contract_status_completed_mean,
    avg((name_contract_status IS NOT DISTINCT FROM 'Demand')::INT)
        AS pos_name_contract_status_demand_mean,
    avg((name_contract_status IS NOT DISTINCT FROM 'Returned to the store')::INT)
        AS pos_name_contract_status_returned_to_the_store_mean,
    avg((name_contract_status IS NOT DISTINCT FROM 'Signed')::INT)
        AS pos_name_contract_status_signed_mean,
    avg((name_contract_status IS NOT DISTINCT FROM 'XNA')::INT)
        AS pos_name_contract_status_xna_mean,
    avg((name_contract_status IS NULL)::INT) AS pos_name_contract_status_nan_mean,
    count(*) AS pos_count
FROM pos_cash_balance
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
