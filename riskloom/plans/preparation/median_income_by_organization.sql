-- The middle of each employer kind's sorted incomes.
SELECT
    organization_type, applicants, incomes,
    nullif((sorted[(incomes + 1) // 2] + sorted[incomes // 2 + 1]) / 2, 'NaN') AS median_income
FROM (
    SELECT
        organization_type,
        count(*) AS applicants,
        count(if(isnan(amt_income_total), NULL, amt_income_total)) AS incomes,
        list(amt_income_total ORDER BY amt_income_total NULLS LAST) AS sorted
    FROM application_train
    WHERE code_gender IS DISTINCT FROM 'XNA' AND organization_type IS NOT NULL
    GROUP BY organization_type
)
