-- The latest statement of each card, totalled per applicant.
SELECT
    sk_id_curr,
    count(*) AS cards,
    max(months_balance) AS latest_month,
    nullif(coalesce(sum(owed), 0), 'NaN') AS balance,
    nullif(coalesce(sum(allowed), 0), 'NaN') AS credit_limit,
    nullif(balance / if(credit_limit = 0, 0, credit_limit), 'NaN') AS utilisation
FROM (
    SELECT sk_id_curr, months_balance, if(isnan(amt_balance), NULL, amt_balance) AS owed,
           if(isnan(amt_credit_limit_actual), NULL, amt_credit_limit_actual) AS allowed
    FROM credit_card_balance
    WHERE sk_id_curr IS NOT NULL AND months_balance IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sk_id_curr, sk_id_prev
        ORDER BY months_balance DESC, owed DESC NULLS LAST, allowed DESC NULLS LAST) = 1
)
GROUP BY sk_id_curr
