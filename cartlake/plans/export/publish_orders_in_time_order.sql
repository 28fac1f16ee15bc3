-- uses: csv_fields
SELECT row_number() OVER (ORDER BY purchased, line_id) AS publish_position,
    fields[1] AS record_key,
    purchased AS order_purchase_timestamp,
    (epoch(purchased) - min(epoch(purchased)) OVER ()) / 864000 AS replay_offset_seconds
FROM (SELECT *, TRY_CAST(fields[4] AS TIMESTAMPTZ) AS purchased FROM csv_fields WHERE file_name = 'orders.csv')
