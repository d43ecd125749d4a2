-- Every category with its place and its normalised name.
SELECT *, count(*) OVER (PARTITION BY table_name, feature_name) > 1 AS collides
FROM (
    SELECT
        table_name, column_name, value AS category, count(*) AS row_count,
        (row_number() OVER (PARTITION BY table_name, column_name ORDER BY value) - 1)::INT
            AS position,
        regexp_replace(strip_accents(regexp_replace(
            lower(column_name || '_' || value), '[ \t\n,;:{}()/=+-]+', '_', 'g')),
            '[^[:ascii:]]', '', 'g') AS feature_name
    FROM @profiling/raw_cells JOIN @profiling/raw_columns USING (table_name, column_name)
    WHERE data_type = 'string' AND value IS NOT NULL
    GROUP BY table_name, column_name, value
)
