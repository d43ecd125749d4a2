-- Each payment with its share paid, shortfall, and days past and before due.
SELECT
    * REPLACE (if(isnan(amt_instalment), NULL, amt_instalment) AS amt_instalment,
               if(isnan(amt_payment), NULL, amt_payment) AS amt_payment),
    nullif(amt_payment / if(amt_instalment = 0, 0, amt_instalment), 'NaN') AS payment_perc,
    nullif(amt_instalment - amt_payment, 'NaN') AS payment_diff,
    greatest(days_entry_payment::BIGINT - days_instalment, 0) AS dpd,
    greatest(days_instalment::BIGINT - days_entry_payment, 0) AS dbd
FROM installments_payments
