-- The first header's fields, typed by the values of the sound lines.
WITH header AS (
    SELECT regexp_extract_all(arg_min(line_text, line_id) || ',', '("[^"]*"|[^,]*),', 1) AS names
    FROM feature_file_lines
    WHERE line_no = 0
), fields AS (
    SELECT
        position::INT AS position,
        trim(names[position], '"') AS raw_name,
        regexp_replace(strip_accents(regexp_replace(
            lower(raw_name), '[ \t\n,;:{}()/=+-]+', '_', 'g')), '[^[:ascii:]]', '', 'g')
            AS field_name
    FROM (SELECT names, unnest(range(4, 21)) AS position FROM header)
)
SELECT
    position, raw_name, field_name,
    CASE
        WHEN position IN (13, 17, 18, 19, 20) THEN 'Float32'
        WHEN count(value) = 0 THEN 'String'
        WHEN count(value) = count(*) FILTER (fits_int) THEN 'Int32'
        WHEN count(value) = count(*) FILTER (fits_bigint) THEN 'Int64'
        ELSE 'Float32'
    END AS dtype
FROM fields LEFT JOIN (FROM @loading/field_values WHERE reason IS NULL) USING (position)
GROUP BY position, raw_name, field_name
