-- The cleaned form with its codes and derived features.
WITH fitted AS @features/fitted_codes,
documents AS (
    SELECT sk_id_curr, if(min(flag) = max(flag), 0, kurtosis(flag)) AS peakedness
    FROM (UNPIVOT (SELECT sk_id_curr, COLUMNS('flag_document_') FROM application_train)
          ON COLUMNS('flag_document_') INTO NAME document VALUE flag)
    GROUP BY sk_id_curr
    HAVING count(flag) >= 4
)
SELECT
    sk_id_curr,
    target,
    (coalesce(list_position((SELECT genders FROM fitted), code_gender), 0) - 1)::INT
        AS code_gender,
    (coalesce(list_position((SELECT cars FROM fitted), flag_own_car), 0) - 1)::INT
        AS flag_own_car,
    (coalesce(list_position((SELECT homes FROM fitted), flag_own_realty), 0) - 1)::INT
        AS flag_own_realty,
    cnt_children, amt_income_total, amt_credit, amt_annuity, amt_goods_price, days_birth,
    days_employed, own_car_age, ext_source_1, ext_source_2, ext_source_3, days_last_phone_change,
    flag_document_3,
    nullif(amt_credit / if(amt_annuity = 0, 0, amt_annuity), 'NaN') AS new_credit_to_annuity_ratio,
    nullif(amt_credit / if(amt_goods_price = 0, 0, amt_goods_price), 'NaN')
        AS new_credit_to_goods_ratio,
    peakedness AS new_doc_ind_kurt,
    list_sum([0, flag_mobil, flag_emp_phone, flag_work_phone, flag_cont_mobile, flag_phone,
              flag_email])::BIGINT AS new_live_ind_sum,
    nullif(amt_income_total / (1 + cnt_children::DOUBLE), 'NaN') AS new_inc_per_chld,
    median_income AS new_inc_by_org,
    nullif(days_employed / days_birth, 'NaN') AS new_employ_to_birth_ratio,
    nullif(amt_annuity / (1 + amt_income_total), 'NaN') AS new_annuity_to_income_ratio,
    nullif(ext_source_1 * ext_source_2 * ext_source_3, 'NaN') AS new_sources_prod,
    nullif(list_avg(scores), 'NaN') AS new_ext_sources_mean,
    coalesce(spread, (SELECT mean_spread FROM fitted)) AS new_scores_std,
    nullif(own_car_age / days_birth, 'NaN') AS new_car_to_birth_ratio,
    nullif(own_car_age / days_employed, 'NaN') AS new_car_to_employ_ratio,
    nullif(days_last_phone_change / days_birth, 'NaN') AS new_phone_to_birth_ratio,
    nullif(days_last_phone_change / days_employed, 'NaN') AS new_phone_to_birth_ratio_employer,
    nullif(amt_credit / if(amt_income_total = 0, 0, amt_income_total), 'NaN')
        AS new_credit_to_income_ratio
FROM @features/training_forms
LEFT JOIN documents USING (sk_id_curr)
LEFT JOIN @preparation/median_income_by_organization USING (organization_type)
