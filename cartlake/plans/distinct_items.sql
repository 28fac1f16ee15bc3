-- The different item rows, with price and freight as decimals that are null unless finite.
SELECT DISTINCT *, TRY_CAST(price AS DECIMAL(30, 8)) AS exact_price,
    TRY_CAST(freight_value AS DECIMAL(30, 8)) AS exact_freight
FROM lake_order_items
