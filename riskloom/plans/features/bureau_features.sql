-- Monthly states per credit, then credits per applicant and segment.
WITH states AS (
    SELECT
        sk_id_bureau,
        min(months_balance)::DOUBLE AS months_balance_min,
        max(months_balance)::DOUBLE AS months_balance_max,
        count(*) AS months_balance_size,
        avg((status IS NOT DISTINCT FROM '0')::INT) AS status_0_mean,
        avg((status IS NOT DISTINCT FROM '1')::INT) AS status_1_mean,
        avg((status IS NOT DISTINCT FROM '2')::INT) AS status_2_mean,
        avg((status IS NOT DISTINCT FROM '3')::INT) AS status_3_mean,
        avg((status IS NOT DISTINCT FROM '4')::INT) AS status_4_mean,
        avg((status IS NOT DISTINCT FROM '5')::INT) AS status_5_mean,
        avg((status IS NOT DISTINCT FROM 'C')::INT) AS status_c_mean,
        avg((status IS NOT DISTINCT FROM 'X')::INT) AS status_x_mean,
        avg((status IS NULL)::INT) AS status_nan_mean
    FROM bureau_balance
    GROUP BY sk_id_bureau
), credits AS (
    SELECT
        sk_id_bureau, sk_id_curr, credit_active,
        if(isnan(COLUMNS('^((?:days|amt|cnt|credit_day)_.*)$')), NULL,
           COLUMNS('^((?:days|amt|cnt|credit_day)_.*)$'))::DOUBLE AS '\1',
        unnest(CASE credit_active WHEN 'Active' THEN ['buro', 'active']
                                  WHEN 'Closed' THEN ['buro', 'closed']
                                  ELSE ['buro'] END) AS segment
    FROM bureau
    WHERE sk_id_curr IS NOT NULL
)
SELECT
    sk_id_curr,
    segment,
    nullif(avg(days_credit), 'NaN') AS days_credit_mean,
    if(bool_or(isinf(days_credit)), NULL, var_samp(days_credit) FILTER (isfinite(days_credit)))
        AS days_credit_var,
    nullif(avg(days_credit_enddate), 'NaN') AS days_credit_enddate_mean,
    nullif(avg(days_credit_update), 'NaN') AS days_credit_update_mean,
    nullif(avg(credit_day_overdue), 'NaN') AS credit_day_overdue_mean,
    nullif(avg(amt_credit_max_overdue), 'NaN') AS amt_credit_max_overdue_mean,
    nullif(avg(amt_credit_sum), 'NaN') AS amt_credit_sum_mean,
    nullif(coalesce(sum(amt_credit_sum), 0)::DOUBLE, 'NaN') AS amt_credit_sum_sum,
    nullif(avg(amt_credit_sum_debt), 'NaN') AS amt_credit_sum_debt_mean,
    nullif(coalesce(sum(amt_credit_sum_debt), 0)::DOUBLE, 'NaN') AS amt_credit_sum_debt_sum,
    nullif(avg(amt_credit_sum_overdue), 'NaN') AS amt_credit_sum_overdue_mean,
    nullif(avg(amt_credit_sum_limit), 'NaN') AS amt_credit_sum_limit_mean,
    nullif(coalesce(sum(amt_credit_sum_limit), 0)::DOUBLE, 'NaN') AS amt_credit_sum_limit_sum,
    max(amt_annuity)::DOUBLE AS amt_annuity_max,
    nullif(avg(amt_annuity), 'NaN') AS amt_annuity_mean,
    nullif(coalesce(sum(cnt_credit_prolong), 0)::DOUBLE, 'NaN') AS cnt_credit_prolong_sum,
    min(months_balance_min)::DOUBLE AS months_balance_min_min,
    max(months_balance_max)::DOUBLE AS months_balance_max_max,
    nullif(avg(months_balance_size), 'NaN') AS months_balance_size_mean,
    nullif(coalesce(sum(months_balance_size), 0)::DOUBLE, 'NaN') AS months_balance_size_sum,
    avg((credit_active IS NOT DISTINCT FROM 'Active')::INT) FILTER (segment = 'buro')
        AS credit_active_active_mean,
    avg((credit_active IS NOT DISTINCT FROM 'Bad debt')::INT) FILTER (segment = 'buro')
        AS credit_active_bad_debt_mean,
    avg((credit_active IS NOT DISTINCT FROM 'Closed')::INT) FILTER (segment = 'buro')
        AS credit_active_closed_mean,
    avg((credit_active IS NOT DISTINCT FROM 'Sold')::INT) FILTER (segment = 'buro')
        AS credit_active_sold_mean,
    avg((credit_active IS NULL)::INT) FILTER (segment = 'buro') AS credit_active_nan_mean,
    avg(status_0_mean) FILTER (segment = 'buro') AS status_0_mean_mean,
    avg(status_1_mean) FILTER (segment = 'buro') AS status_1_mean_mean,
    avg(status_2_mean) FILTER (segment = 'buro') AS status_2_mean_mean,
    avg(status_3_mean) FILTER (segment = 'buro') AS status_3_mean_mean,
    avg(status_4_mean) FILTER (segment = 'buro') AS status_4_mean_mean,
    avg(status_5_mean) FILTER (segment = 'buro') AS status_5_mean_mean,
    avg(status_c_mean) FILTER (segment = 'buro') AS status_c_mean_mean,
    avg(status_x_mean) FILTER (segment = 'buro') AS status_x_mean_mean,
    avg(status_nan_mean) FILTER (segment = 'buro') AS status_nan_mean_mean
FROM credits LEFT JOIN states USING (sk_id_bureau)
GROUP BY sk_id_curr, segment
