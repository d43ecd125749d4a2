-- Each purchase with the user's newest click of the past week and newest order.
SELECT p.event_id, p.user_id, p.ts, latest_click.*, latest_order.*
FROM events p
LEFT JOIN LATERAL (
    SELECT c.ts AS click_ts, c.value AS click_value
    FROM events c
    WHERE c.event_type = 'click' AND c.user_id = p.user_id
        AND c.ts BETWEEN p.ts - INTERVAL 7 DAY AND p.ts
    ORDER BY c.ts DESC, c.event_id DESC, c.value DESC NULLS LAST
    LIMIT 1
) latest_click ON true
LEFT JOIN LATERAL (
    SELECT
        o_orderdate AS order_o_orderdate,
        o_totalprice AS order_o_totalprice,
        o_orderstatus AS order_o_orderstatus
    FROM orders
    WHERE o_custkey = p.user_id AND o_orderdate <= p.ts
    ORDER BY o_orderdate DESC, o_orderkey DESC
    LIMIT 1
) latest_order ON true
WHERE p.event_type = 'purchase'
