-- All payments numbered by one sort.
SELECT
    row_number() OVER (
        ORDER BY sk_id_curr NULLS FIRST, sk_id_prev, num_instalment_number NULLS FIRST,
                 num_instalment_version NULLS FIRST, days_instalment NULLS FIRST,
                 days_entry_payment NULLS FIRST, amt_instalment NULLS FIRST,
                 amt_payment NULLS FIRST) AS seq,
    *,
    TIMESTAMP '2022-12-07 12:33:20' - to_seconds(seq) AS event_timestamp
FROM installments_payments
