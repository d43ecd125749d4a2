-- The view's fields in their declared types; a value too large for a float is infinite.
SELECT
    sk_id_curr, event_timestamp, created, target, flag_own_car,
    days_birth::BIGINT AS days_birth,
    cnt_children::FLOAT AS cnt_children,
    nullif(coalesce(try_cast(amt_income_total AS FLOAT), sign(amt_income_total) * 'inf'::FLOAT),
           'NaN') AS amt_income_total,
    nullif(coalesce(try_cast(ext_source_2 AS FLOAT), sign(ext_source_2) * 'inf'::FLOAT),
           'NaN') AS ext_source_2
FROM applicant_snapshots
