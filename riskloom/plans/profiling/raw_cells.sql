-- Every cell of the seven raw tables, as text.
SELECT 'application_train' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM application_train)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'bureau', column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM bureau)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'bureau_balance', column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM bureau_balance)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'previous_application', column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM previous_application)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'pos_cash_balance', column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM pos_cash_balance)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'installments_payments', column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM installments_payments)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'credit_card_balance', column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM credit_card_balance)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
