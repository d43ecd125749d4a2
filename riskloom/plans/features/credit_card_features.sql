-- Four statistics of every card measure and state, per applicant.
WITH statements AS (
    SELECT
        sk_id_curr,
        if(isnan(COLUMNS('^((?:months|amt|cnt|sk_dpd).*)$')), NULL,
           COLUMNS('^((?:months|amt|cnt|sk_dpd).*)$'))::DOUBLE AS 'cc_\1',
        (name_contract_status IS NOT DISTINCT FROM 'Active')::DOUBLE
            AS cc_name_contract_status_active,
        (name_contract_status IS NOT DISTINCT FROM 'Approved')::DOUBLE
            AS cc_name_contract_status_approved,
        (name_contract_status IS NOT DISTINCT FROM 'Completed')::DOUBLE
            AS cc_name_contract_status_completed,
        (name_contract_status IS NOT DISTINCT FROM 'Demand')::DOUBLE
            AS cc_name_contract_status_demand,
        (name_contract_status IS NOT DISTINCT FROM 'Refused')::DOUBLE
            AS cc_name_contract_status_refused,
        (name_contract_status IS NOT DISTINCT FROM 'Sent proposal')::DOUBLE
            AS cc_name_contract_status_sent_proposal,
        (name_contract_status IS NOT DISTINCT FROM 'Signed')::DOUBLE
            AS cc_name_contract_status_signed,
        (name_contract_status IS NULL)::DOUBLE AS cc_name_contract_status_nan
    FROM credit_card_balance
    WHERE sk_id_curr IS NOT NULL
)
SELECT
    sk_id_curr,
    statistic,
    nullif(CASE
        WHEN statistic = 'max' THEN max(COLUMNS('^(cc_.*)$'))
        WHEN statistic = 'mean' THEN avg(COLUMNS('^(cc_.*)$'))
        WHEN statistic = 'sum' THEN coalesce(sum(COLUMNS('^(cc_.*)$')), 0)
        WHEN NOT bool_or(isinf(COLUMNS('^(cc_.*)$')))
            THEN var_samp(if(isfinite(COLUMNS('^(cc_.*)$')), COLUMNS('^(cc_.*)$'), NULL))
    END, 'NaN') AS '\1',
    count(*) AS cc_count
FROM (SELECT *, unnest(['max', 'mean', 'sum', 'var']) AS statistic FROM statements)
GROUP BY sk_id_curr, statistic
