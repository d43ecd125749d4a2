-- Values ranked by the first row that has them.
SELECT
    sk_id_prev,
    if(goods IS NULL, -1, dense_rank() OVER (ORDER BY goods NULLS LAST) - 1)
        AS goods_code,
    if(product IS NULL, -1, dense_rank() OVER (ORDER BY product NULLS LAST) - 1)
        AS product_code,
    if(applicant IS NULL, -1, dense_rank() OVER (ORDER BY applicant NULLS LAST) - 1)
        AS applicant_code
FROM (
    SELECT
        sk_id_prev,
        if(name_goods_category IS NULL, NULL,
           min(sk_id_prev) OVER (PARTITION BY name_goods_category)) AS goods,
        if(product_combination IS NULL, NULL,
           min(sk_id_prev) OVER (PARTITION BY product_combination)) AS product,
        if(sk_id_curr IS NULL, NULL,
           min(sk_id_prev) OVER (PARTITION BY sk_id_curr)) AS applicant
    FROM previous_application
)
