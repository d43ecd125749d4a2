-- One figure from each history, for every applicant who has any.
SELECT *
FROM (SELECT sk_id_curr,
             nullif(avg(if(isnan(amt_credit_sum), NULL, amt_credit_sum)), 'NaN')
                 AS buro_amt_credit_sum_mean
      FROM bureau GROUP BY ALL)
FULL JOIN (SELECT sk_id_curr,
                  nullif(avg(if(isnan(amt_credit), NULL, amt_credit)), 'NaN')
                      AS prev_amt_credit_mean,
                  max(if(isnan(amt_credit), NULL, amt_credit)) AS prev_amt_credit_max
           FROM previous_application GROUP BY ALL) USING (sk_id_curr)
FULL JOIN (SELECT sk_id_curr, count(*) AS pos_count
           FROM pos_cash_balance GROUP BY ALL) USING (sk_id_curr)
FULL JOIN (SELECT sk_id_curr, count(*) AS instal_count
           FROM installments_payments GROUP BY ALL) USING (sk_id_curr)
FULL JOIN (SELECT sk_id_curr, count(*) AS cc_count
           FROM credit_card_balance GROUP BY ALL) USING (sk_id_curr)
