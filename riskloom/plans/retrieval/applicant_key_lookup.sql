-- The snapshots of applicants with a written-off or sold credit.
SELECT *
FROM applicant_snapshots
WHERE sk_id_curr IN (SELECT sk_id_curr FROM bureau WHERE credit_active IN ('Bad debt', 'Sold'))
