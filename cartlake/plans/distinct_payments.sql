-- The different payment rows, with the value as a decimal that is null unless finite.
SELECT DISTINCT *, TRY_CAST(payment_value AS DECIMAL(30, 8)) AS exact_value FROM lake_order_payments
