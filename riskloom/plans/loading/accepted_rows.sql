-- The sound lines as typed rows.
SELECT
    line_id,
    source_type,
    try_cast(fields[3] AS BIGINT) AS sk_id_curr,
    try_cast(fields[4] AS INT) AS target,
    try_cast(fields[5] AS DOUBLE) AS code_gender,
    try_cast(fields[6] AS DOUBLE) AS amt_income_total,
    try_cast(fields[7] AS DOUBLE) AS amt_credit,
    try_cast(fields[8] AS DOUBLE) AS days_birth,
    try_cast(fields[9] AS DOUBLE) AS days_employed,
    try_cast(fields[10] AS DOUBLE) AS ext_source_1,
    try_cast(fields[11] AS DOUBLE) AS ext_source_2,
    try_cast(fields[12] AS DOUBLE) AS ext_source_3,
    try_cast(fields[13] AS DOUBLE) AS new_phone_to_birth_ratio_employer,
    try_cast(fields[14] AS DOUBLE) AS name_type_suite_friend_colleague,
    try_cast(fields[15] AS DOUBLE) AS name_housing_type_pied_a_terre,
    try_cast(fields[16] AS DOUBLE) AS buro_credit_type_overdraft_agreed__mean,
    try_cast(fields[17] AS DOUBLE) AS prev_app_credit_perc_max,
    try_cast(fields[18] AS DOUBLE) AS refused_app_credit_perc_max,
    try_cast(fields[19] AS DOUBLE) AS instal_payment_perc_max,
    try_cast(fields[20] AS DOUBLE) AS instal_payment_perc_min
FROM @loading/judged_lines
WHERE reason IS NULL
