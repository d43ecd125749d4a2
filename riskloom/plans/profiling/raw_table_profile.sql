-- Shape, types and present values of the raw tables.
SELECT
    table_name, column_name, position, data_type,
    count(cells.table_name) AS row_count,
    (count(*) OVER (PARTITION BY table_name))::INT AS column_count,
    count(value) FILTER (data_type != 'double' OR value NOT IN ('nan', '-nan')) AS non_null
FROM @profiling/raw_columns LEFT JOIN @profiling/raw_cells cells USING (table_name, column_name)
GROUP BY table_name, column_name, position, data_type
