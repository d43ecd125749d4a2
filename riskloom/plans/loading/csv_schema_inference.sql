-- The first type that all values of a file's field fit.
SELECT
    file_name,
    position,
    count(value) AS filled,
    CASE count(value)
        WHEN 0 THEN 'string'
        WHEN count(*) FILTER (fits_int) THEN 'int'
        WHEN count(*) FILTER (fits_bigint) THEN 'bigint'
        WHEN count(*) FILTER (fits_double) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM @loading/field_values
GROUP BY file_name, position
