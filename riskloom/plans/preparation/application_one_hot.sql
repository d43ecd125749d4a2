-- Each application compared with every category of each column.
WITH cells AS @preparation/training_categories,
vocabulary AS (SELECT DISTINCT place, category AS known FROM cells WHERE category IS NOT NULL)
SELECT
    sk_id_curr,
    string_agg(if(category = known, '1', '0'), '' ORDER BY place, known) AS indicators
FROM cells JOIN vocabulary USING (place)
GROUP BY sk_id_curr
