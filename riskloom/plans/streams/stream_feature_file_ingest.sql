-- The stream must accept exactly the lines that a batch run accepts.
SELECT * FROM @loading/accepted_rows
