-- Line items per order, then orders per customer and status.
WITH items AS (
    SELECT
        l_orderkey AS o_orderkey,
        count(*) AS lines,
        nullif(avg(if(isnan(l_quantity), NULL, l_quantity)), 'NaN') AS quantity_mean
    FROM lineitem
    GROUP BY l_orderkey
), segments AS (
    SELECT
        o_custkey AS c_custkey,
        segment,
        count(*) AS count,
        nullif(avg(totalprice), 'NaN') AS totalprice_mean,
        nullif(coalesce(sum(totalprice), 0)::DOUBLE, 'NaN') AS totalprice_sum,
        if(bool_or(isinf(totalprice)), NULL, var_samp(totalprice) FILTER (isfinite(totalprice)))
            AS totalprice_var,
        nullif(coalesce(sum(lines), 0)::DOUBLE, 'NaN') AS lines_sum,
        nullif(avg(quantity_mean), 'NaN') AS quantity_mean_mean
    FROM (SELECT *, if(isnan(o_totalprice), NULL, o_totalprice) AS totalprice,
                 unnest(['all', 'status ' || o_orderstatus]) AS segment
          FROM orders LEFT JOIN items USING (o_orderkey))
    GROUP BY o_custkey, segment
)
SELECT
    c_custkey,
    ord.count AS ord_count,
    ord.totalprice_mean AS ord_totalprice_mean,
    ord.totalprice_sum AS ord_totalprice_sum,
    ord.totalprice_var AS ord_totalprice_var,
    ord.lines_sum AS ord_lines_sum,
    ord.quantity_mean_mean AS ord_quantity_mean_mean,
    opened.count AS open_count,
    opened.totalprice_mean AS open_totalprice_mean,
    opened.totalprice_sum AS open_totalprice_sum,
    opened.totalprice_var AS open_totalprice_var,
    opened.lines_sum AS open_lines_sum,
    opened.quantity_mean_mean AS open_quantity_mean_mean,
    done.count AS done_count,
    done.totalprice_mean AS done_totalprice_mean,
    done.totalprice_sum AS done_totalprice_sum,
    done.totalprice_var AS done_totalprice_var,
    done.lines_sum AS done_lines_sum,
    done.quantity_mean_mean AS done_quantity_mean_mean,
    coalesce(opened.count, 0) / ord.count AS ord_open_share
FROM customer
LEFT JOIN (FROM segments WHERE segment = 'all') ord USING (c_custkey)
LEFT JOIN (FROM segments WHERE segment = 'status O') opened USING (c_custkey)
LEFT JOIN (FROM segments WHERE segment = 'status F') done USING (c_custkey)
