-- The values of each two-valued column in order of first appearance, and the mean score spread.
SELECT
    (SELECT list(code_gender ORDER BY first_id) FROM (
        SELECT code_gender, min(sk_id_curr) AS first_id FROM @features/training_forms
        WHERE code_gender IS NOT NULL GROUP BY ALL)) AS genders,
    (SELECT list(flag_own_car ORDER BY first_id) FROM (
        SELECT flag_own_car, min(sk_id_curr) AS first_id FROM @features/training_forms
        WHERE flag_own_car IS NOT NULL GROUP BY ALL)) AS cars,
    (SELECT list(flag_own_realty ORDER BY first_id) FROM (
        SELECT flag_own_realty, min(sk_id_curr) AS first_id FROM @features/training_forms
        WHERE flag_own_realty IS NOT NULL GROUP BY ALL)) AS homes,
    (SELECT avg(spread) FROM @features/training_forms) AS mean_spread
