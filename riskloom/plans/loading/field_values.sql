-- Every value of the lines with 20 fields, and which types it fits.
SELECT
    file_name, reason, position::INT AS position, nullif(text, '') AS value,
    regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS INT) IS NOT NULL AS fits_int,
    regexp_full_match(text, '-?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL AS fits_bigint,
    regexp_full_match(text, '-?(inf|[0-9]+(\.[0-9]+)?(e[-+]?[0-9]+)?)') AS fits_double
FROM (SELECT file_name, reason, unnest(range(1, 21)) AS position, unnest(fields) AS text
      FROM @loading/judged_lines
      WHERE len(fields) = 20)
