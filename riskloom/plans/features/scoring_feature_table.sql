-- New applicants with the codes, medians and categories of the training applications.
WITH fitted AS @features/fitted_codes,
known AS (
    SELECT DISTINCT place, category FROM @preparation/training_categories
    WHERE code_gender IS DISTINCT FROM 'XNA'
), unknown AS (
    SELECT sk_id_curr, count(category) AS unseen
    FROM @preparation/scoring_categories ANTI JOIN known USING (place, category)
    GROUP BY sk_id_curr
)
SELECT
    sk_id_curr,
    (coalesce(list_position((SELECT genders FROM fitted), code_gender), 0) - 1)::INT
        AS code_gender,
    (coalesce(list_position((SELECT cars FROM fitted), flag_own_car), 0) - 1)::INT
        AS flag_own_car,
    (coalesce(list_position((SELECT homes FROM fitted), flag_own_realty), 0) - 1)::INT
        AS flag_own_realty,
    median_income AS new_inc_by_org,
    coalesce(spread, (SELECT mean_spread FROM fitted)) AS new_scores_std,
    coalesce(unseen, 0)::INT AS unseen_categories,
    buro_amt_credit_sum_mean, prev_amt_credit_mean, pos_count, instal_count, cc_count
FROM @features/scoring_forms
LEFT JOIN unknown USING (sk_id_curr)
LEFT JOIN @preparation/median_income_by_organization USING (organization_type)
LEFT JOIN @features/history_totals USING (sk_id_curr)
