-- Every application paired with all its applicant's earlier payments.
SELECT
    a.sk_id_prev,
    a.sk_id_curr,
    count(dpd) AS payments,
    count(*) FILTER (dpd > 0) AS late_payments,
    count(*) FILTER (days_entry_payment >= days_decision::BIGINT - 365) AS recent_payments,
    max(dpd) AS dpd_max,
    avg(dpd) AS dpd_mean
FROM previous_application a
LEFT JOIN @features/payment_measures p
    ON p.sk_id_curr = a.sk_id_curr AND days_entry_payment < days_decision
GROUP BY a.sk_id_prev, a.sk_id_curr
