-- The first 10,000 rows in key order; nulls sort last.
SELECT *
FROM pos_cash_balance
ORDER BY sk_id_curr, sk_id_prev, months_balance, name_contract_status, sk_dpd, sk_dpd_def
LIMIT 10000
