-- One row per product with each column's greatest value.
SELECT product_id, max(COLUMNS(* EXCLUDE product_id)) FROM lake_products GROUP BY product_id
