-- What the store serves on 2024-01-01 against each application form, field by field.
WITH served AS (
    SELECT sk_id_curr, CAST(COLUMNS(* EXCLUDE (sk_id_curr, event_timestamp, created)) AS DOUBLE)
    FROM applicant_snapshots
    WHERE event_timestamp
        BETWEEN TIMESTAMP '2024-01-01' - INTERVAL 3650 DAY AND TIMESTAMP '2024-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY sk_id_curr ORDER BY event_timestamp DESC, created DESC
    ) = 1
),
forms AS (
    SELECT sk_id_curr, CAST(COLUMNS(* EXCLUDE sk_id_curr) AS DOUBLE)
    FROM (
        SELECT
            sk_id_curr, target, cnt_children, amt_income_total, amt_credit, days_birth,
            ext_source_1, ext_source_2, ext_source_3,
            CASE flag_own_car WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS flag_own_car,
            CASE flag_own_realty WHEN 'Y' THEN 1 WHEN 'N' THEN 0 END AS flag_own_realty
        FROM application_train
    )
),
cells AS (
    SELECT
        f.sk_id_curr, f.field, s.field IS NOT NULL AS is_served,
        if(isnan(s.value), NULL, s.value) AS in_store, if(isnan(f.value), NULL, f.value) AS on_form
    FROM (FROM forms UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE sk_id_curr)))) f
    LEFT JOIN (
        FROM served UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE sk_id_curr)))
    ) s ON s.sk_id_curr = f.sk_id_curr AND s.field = f.field
)
SELECT
    field,
    CASE WHEN NOT is_served THEN 'not_served'
        WHEN in_store IS NOT DISTINCT FROM on_form THEN 'equal'
        WHEN in_store IS NULL THEN 'lost'
        WHEN on_form IS NULL THEN 'added'
        ELSE 'changed' END AS outcome,
    count(*) AS applicants,
    min(sk_id_curr) AS first_id,
    max(abs(in_store - on_form)) FILTER (in_store != on_form) AS max_difference
FROM cells
GROUP BY field, outcome
