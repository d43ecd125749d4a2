-- The five day columns without their placeholder.
SELECT
    sk_id_prev, sk_id_curr,
    nullif(nullif(COLUMNS('^(days_(?:first|last|termination).*)$'), 365243), 'NaN') AS '\1'
FROM previous_application
