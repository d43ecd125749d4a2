-- Repeats, broken links and the heaviest link of each history table.
WITH applicants AS (
    SELECT sk_id_curr FROM application_train UNION SELECT sk_id_curr FROM application_test
), distinct_rows AS (
    SELECT 'bureau' AS table_name, sk_id_curr AS link,
           sk_id_curr IN (FROM applicants) AS has_parent, copies
    FROM (SELECT *, count(*) AS copies FROM bureau GROUP BY ALL)
    UNION ALL
    SELECT 'bureau_balance', sk_id_bureau,
           sk_id_bureau IN (SELECT sk_id_bureau FROM bureau), copies
    FROM (SELECT *, count(*) AS copies FROM bureau_balance GROUP BY ALL)
    UNION ALL
    SELECT 'previous_application', sk_id_curr,
           sk_id_curr IN (FROM applicants), copies
    FROM (SELECT *, count(*) AS copies FROM previous_application GROUP BY ALL)
    UNION ALL
    SELECT 'pos_cash_balance', sk_id_curr,
           sk_id_curr IN (FROM applicants), copies
    FROM (SELECT *, count(*) AS copies FROM pos_cash_balance GROUP BY ALL)
    UNION ALL
    SELECT 'installments_payments', sk_id_curr,
           sk_id_curr IN (FROM applicants), copies
    FROM (SELECT *, count(*) AS copies FROM installments_payments GROUP BY ALL)
    UNION ALL
    SELECT 'credit_card_balance', sk_id_curr,
           sk_id_curr IN (FROM applicants), copies
    FROM (SELECT *, count(*) AS copies FROM credit_card_balance GROUP BY ALL)
), links AS (
    SELECT table_name, link, has_parent, sum(copies) AS total, sum(copies - 1) AS repeats
    FROM distinct_rows
    GROUP BY ALL
)
SELECT
    table_name,
    coalesce(sum(total), 0)::BIGINT AS row_count,
    coalesce(sum(repeats), 0)::BIGINT AS repeated_rows,
    coalesce(sum(total) FILTER (link IS NULL), 0)::BIGINT AS null_links,
    coalesce(sum(total) FILTER (link IS NOT NULL AND NOT has_parent), 0)::BIGINT AS orphan_rows,
    count(link) AS distinct_links,
    first(link ORDER BY total DESC, link) FILTER (link IS NOT NULL) AS top_link,
    coalesce(max(total) FILTER (link IS NOT NULL), 0)::BIGINT AS top_link_rows
FROM (SELECT DISTINCT table_name FROM @profiling/raw_columns) LEFT JOIN links USING (table_name)
WHERE table_name != 'application_train'
GROUP BY table_name
