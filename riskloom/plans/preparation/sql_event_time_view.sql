-- The applications numbered from 0, one minute apart.
SELECT
    row_number() OVER (ORDER BY sk_id_curr) - 1 AS row_index,
    sk_id_curr, target, code_gender, amt_income_total,
    DATE '2022-12-07' AS created_date,
    TIMESTAMP '2022-12-07 12:33:20' - to_minutes(row_index) AS event_timestamp
FROM application_train
