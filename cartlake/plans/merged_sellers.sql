-- One row per seller with each column's greatest value.
SELECT seller_id, max(COLUMNS(* EXCLUDE seller_id)) FROM lake_sellers GROUP BY seller_id
