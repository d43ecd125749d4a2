-- Applicants and defaults by which histories they have.
SELECT
    * EXCLUDE (target),
    count(*) AS applicants,
    count(*) FILTER (target IN (0, 1)) AS labelled,
    avg(target) FILTER (target IN (0, 1)) AS default_rate
FROM (
    SELECT
        target,
        EXISTS (FROM bureau h WHERE h.sk_id_curr = a.sk_id_curr) AS has_bureau,
        EXISTS (FROM previous_application h WHERE h.sk_id_curr = a.sk_id_curr) AS has_previous,
        EXISTS (FROM pos_cash_balance h WHERE h.sk_id_curr = a.sk_id_curr) AS has_pos,
        EXISTS (FROM installments_payments h WHERE h.sk_id_curr = a.sk_id_curr) AS has_installments,
        EXISTS (FROM credit_card_balance h WHERE h.sk_id_curr = a.sk_id_curr) AS has_card
    FROM application_train a
)
GROUP BY ALL
