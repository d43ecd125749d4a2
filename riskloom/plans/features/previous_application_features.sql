-- Earlier applications per applicant and segment.
WITH applications AS (
    SELECT
        sk_id_curr, name_contract_status,
        if(isnan(COLUMNS('^((?:days|amt|cnt|hour|rate)_.*)$')), NULL,
           COLUMNS('^((?:days|amt|cnt|hour|rate)_.*)$'))::DOUBLE AS '\1',
        nullif(amt_application / if(amt_credit = 0, 0, amt_credit), 'NaN') AS app_credit_perc,
        unnest(CASE name_contract_status WHEN 'Approved' THEN ['prev', 'approved']
                                         WHEN 'Refused' THEN ['prev', 'refused']
                                         ELSE ['prev'] END) AS segment
    FROM previous_application
    WHERE sk_id_curr IS NOT NULL
)
SELECT
    sk_id_curr,
    segment,
    max(amt_annuity)::DOUBLE AS amt_annuity_max,
    nullif(avg(amt_annuity), 'NaN') AS amt_annuity_mean,
    max(amt_application)::DOUBLE AS amt_application_max,
    nullif(avg(amt_application), 'NaN') AS amt_application_mean,
    max(amt_credit)::DOUBLE AS amt_credit_max,
    nullif(avg(amt_credit), 'NaN') AS amt_credit_mean,
    max(app_credit_perc)::DOUBLE AS app_credit_perc_max,
    nullif(avg(app_credit_perc), 'NaN') AS app_credit_perc_mean,
    max(amt_down_payment)::DOUBLE AS amt_down_payment_max,
    nullif(avg(amt_down_payment), 'NaN') AS amt_down_payment_mean,
    max(amt_goods_price)::DOUBLE AS amt_goods_price_max,
    nullif(avg(amt_goods_price), 'NaN') AS amt_goods_price_mean,
    max(hour_appr_process_start)::DOUBLE AS hour_appr_process_start_max,
    nullif(avg(hour_appr_process_start), 'NaN') AS hour_appr_process_start_mean,
    max(rate_down_payment)::DOUBLE AS rate_down_payment_max,
    nullif(avg(rate_down_payment), 'NaN') AS rate_down_payment_mean,
    max(days_decision)::DOUBLE AS days_decision_max,
    nullif(avg(days_decision), 'NaN') AS days_decision_mean,
    nullif(avg(cnt_payment), 'NaN') AS cnt_payment_mean,
    nullif(coalesce(sum(cnt_payment), 0)::DOUBLE, 'NaN') AS cnt_payment_sum,
    avg((name_contract_status IS NOT DISTINCT FROM 'Approved')::INT) FILTER (segment = 'prev')
        AS name_contract_status_approved_mean,
    avg((name_contract_status IS NOT DISTINCT FROM 'Canceled')::INT) FILTER (segment = 'prev')
        AS name_contract_status_canceled_mean,
    avg((name_contract_status IS NOT DISTINCT FROM 'Refused')::INT) FILTER (segment = 'prev')
        AS name_contract_status_refused_mean,
    avg((name_contract_status IS NOT DISTINCT FROM 'Unused offer')::INT) FILTER (segment = 'prev')
        AS name_contract_status_unused_offer_mean,
    avg((name_contract_status IS NULL)::INT) FILTER (segment = 'prev')
        AS name_contract_status_nan_mean
FROM applications
GROUP BY sk_id_curr, segment
