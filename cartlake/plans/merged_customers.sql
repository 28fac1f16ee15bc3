-- One row per account with each column's greatest value.
SELECT customer_id, max(COLUMNS(* EXCLUDE customer_id)) FROM lake_customers GROUP BY customer_id
