-- Each new application compared with every training category, and with null.
WITH vocabulary AS (
    SELECT place, category AS known FROM @preparation/training_categories
    UNION
    SELECT unnest(range(13)), NULL
)
SELECT
    sk_id_curr,
    string_agg(if(category IS NOT DISTINCT FROM known, '1', '0'), ''
               ORDER BY place, known NULLS LAST) AS indicators,
    (13 - count(*) FILTER (category IS NOT DISTINCT FROM known))::INT AS unseen
FROM @preparation/scoring_categories JOIN vocabulary USING (place)
GROUP BY sk_id_curr
