-- uses: ingested_column_counts
SELECT * FROM ingested_column_counts WHERE table_name IN ('customers', 'products', 'sellers')
