-- Every data line with its fields and the first reason to reject it.
SELECT
    *,
    string_split(line_text, ',') AS fields,
    CASE
        WHEN source_type NOT IN ('train', 'test') THEN 'unknown_source'
        WHEN line_text = '' THEN 'blank'
        WHEN len(fields) != 20 THEN 'field_count'
        WHEN NOT regexp_full_match(fields[3], '[0-9]{1,18}') THEN 'bad_id'
        WHEN fields[4] NOT IN ('', '0', '1') THEN 'bad_label'
        WHEN len([f FOR f IN fields
                  IF NOT regexp_full_match(f, '|-?(inf|[0-9]+(\.[0-9]+)?(e[-+]?[0-9]+)?)')]) > 0
            THEN 'bad_number'
    END AS reason
FROM feature_file_lines
WHERE line_no > 0
