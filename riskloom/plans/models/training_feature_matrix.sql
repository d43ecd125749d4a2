-- The training lines, filled, clipped and scaled with the statistics of the labelled ones.
WITH cells AS (
    FROM @loading/accepted_rows UNPIVOT INCLUDE NULLS (
        x FOR feature IN (COLUMNS(* EXCLUDE (line_id, source_type, sk_id_curr, target))))
    WHERE source_type = 'train'
), fitted AS (
    SELECT
        feature,
        least(greatest(coalesce(nullif(avg(x), 'NaN'), 0), -1e11), 1e11) AS fill,
        least(greatest(coalesce(min(x), 0), -1e11), 1e11) AS low,
        least(greatest(coalesce(max(x), 0), -1e11), 1e11) AS high
    FROM cells
    WHERE target IS NOT NULL
    GROUP BY feature
), prepared AS (
    SELECT
        *,
        if(low = high, 0, (least(greatest(coalesce(x, fill), -1e11), 1e11) - low) / (high - low))
            AS scaled
    FROM cells JOIN fitted USING (feature)
)
SELECT
    line_id, sk_id_curr, target,
    if(target IS NULL, 'score', 'train') AS split,
    max(scaled) FILTER (feature = 'code_gender') AS code_gender,
    max(scaled) FILTER (feature = 'amt_income_total') AS amt_income_total,
    max(scaled) FILTER (feature = 'amt_credit') AS amt_credit,
    max(scaled) FILTER (feature = 'days_birth') AS days_birth,
    max(scaled) FILTER (feature = 'days_employed') AS days_employed,
    max(scaled) FILTER (feature = 'ext_source_1') AS ext_source_1,
    max(scaled) FILTER (feature = 'ext_source_2') AS ext_source_2,
    max(scaled) FILTER (feature = 'ext_source_3') AS ext_source_3,
    max(scaled) FILTER (feature = 'new_phone_to_birth_ratio_employer')
        AS new_phone_to_birth_ratio_employer,
    max(scaled) FILTER (feature = 'name_type_suite_friend_colleague')
        AS name_type_suite_friend_colleague,
    max(scaled) FILTER (feature = 'name_housing_type_pied_a_terre')
        AS name_housing_type_pied_a_terre,
    max(scaled) FILTER (feature = 'buro_credit_type_overdraft_agreed__mean')
        AS buro_credit_type_overdraft_agreed__mean,
    max(scaled) FILTER (feature = 'prev_app_credit_perc_max') AS prev_app_credit_perc_max,
    max(scaled) FILTER (feature = 'refused_app_credit_perc_max') AS refused_app_credit_perc_max,
    max(scaled) FILTER (feature = 'instal_payment_perc_max') AS instal_payment_perc_max,
    max(scaled) FILTER (feature = 'instal_payment_perc_min') AS instal_payment_perc_min
FROM prepared
GROUP BY line_id, sk_id_curr, target
