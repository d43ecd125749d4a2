-- Each applicant's share of earlier applications per category.
SELECT
    sk_id_curr, column_name, coalesce(value, 'nan') AS category,
    count(*) / sum(count(*)) OVER (PARTITION BY sk_id_curr, column_name) AS share
FROM previous_application UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (COLUMNS('^(name|code|weekday|flag|channel|product)_')))
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr, column_name, category
