-- The usable new forms with missing values as null, and the spread of their outside scores.
SELECT
    sk_id_curr, cnt_children, days_birth,
    nullif(days_employed, 365243) AS days_employed,
    COLUMNS('^(flag_|code_|name_|occupation|organization|weekday)'),
    fondkapremont_mode, housetype_mode, wallsmaterial_mode, emergencystate_mode,
    if(isnan(COLUMNS('^((?:amt_|ext_source_|own_car_age|days_last_phone).*)$')), NULL,
       COLUMNS('^((?:amt_|ext_source_|own_car_age|days_last_phone).*)$')) AS '\1',
    [x FOR x IN [ext_source_1, ext_source_2, ext_source_3] IF NOT isnan(x)] AS scores,
    if(len([x FOR x IN scores IF isinf(x)]) = 0,
       list_stddev_samp([x FOR x IN scores IF isfinite(x)]), NULL) AS spread
FROM application_test
WHERE code_gender IS DISTINCT FROM 'XNA'
