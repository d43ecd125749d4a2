-- The place and type of every column of the seven raw tables.
SELECT
    table_name, column_name, ordinal_position::INT AS position,
    CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                   ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN (
    'application_train', 'bureau', 'bureau_balance', 'previous_application', 'pos_cash_balance',
    'installments_payments', 'credit_card_balance')
