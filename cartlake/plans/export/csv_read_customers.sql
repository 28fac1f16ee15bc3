-- uses: csv_fields
SELECT fields[1] AS customer_id, fields[2] AS customer_unique_id, fields[3] AS customer_zip_code_prefix,
    fields[4] AS customer_city, fields[5] AS customer_state
FROM csv_fields
WHERE file_name = 'customers.csv'
