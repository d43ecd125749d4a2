-- The rows as they were before they were written.
SELECT
    * REPLACE (
        if(isnan(amt_annuity), NULL, amt_annuity) AS amt_annuity,
        if(isnan(amt_application), NULL, amt_application) AS amt_application,
        if(isnan(amt_credit), NULL, amt_credit) AS amt_credit,
        if(isnan(amt_down_payment), NULL, amt_down_payment) AS amt_down_payment,
        if(isnan(amt_goods_price), NULL, amt_goods_price) AS amt_goods_price,
        if(isnan(rate_down_payment), NULL, rate_down_payment) AS rate_down_payment,
        if(isnan(cnt_payment), NULL, cnt_payment) AS cnt_payment,
        if(isnan(days_first_drawing), NULL, days_first_drawing) AS days_first_drawing,
        if(isnan(days_first_due), NULL, days_first_due) AS days_first_due,
        if(isnan(days_last_due_1st_version), NULL, days_last_due_1st_version)
            AS days_last_due_1st_version,
        if(isnan(days_last_due), NULL, days_last_due) AS days_last_due,
        if(isnan(days_termination), NULL, days_termination) AS days_termination),
    nullif(amt_application / if(amt_credit = 0, 0, amt_credit), 'NaN') AS app_credit_perc
FROM previous_application
