-- uses: csv_fields
WITH files(file_name, width, time_fields) AS (
    VALUES ('orders.csv', 8, [4, 5, 6, 7, 8]), ('order_items.csv', 7, [5]), ('order_payments.csv', 5, []),
        ('customers.csv', 5, []), ('products.csv', 9, []), ('sellers.csv', 4, [])
), records AS (
    SELECT *, [f = strftime(try_strptime(f, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') FOR f IN fields] AS is_time
    FROM csv_fields
)
SELECT file_name,
    count(fields) AS record_count,
    (SELECT count(*) FROM csv_lines l WHERE l.file_name = files.file_name AND line_text = '') AS empty_lines,
    count(*) FILTER (len(fields) < width) AS short_records,
    count(*) FILTER (len(fields) > width) AS long_records,
    count(*) FILTER (fields[1] = '') AS empty_id_records,
    sum(len([n FOR n IN time_fields IF fields[n] <> '' AND is_time[n] IS NOT TRUE]))::BIGINT AS bad_time_values,
    count(fields) FILTER (file_name = 'orders.csv' AND is_time[4] IS NOT TRUE) AS blocking_records
FROM files LEFT JOIN records USING (file_name)
GROUP BY files.file_name
