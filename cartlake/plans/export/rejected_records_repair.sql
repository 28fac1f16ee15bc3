-- uses: lake_columns, rejected_objects
SELECT topic, msg_time, msg_partition, msg_offset, element,
    bool_or(column_name = 'order_id' AND given IS NULL) AS id_from_key,
    max(restored) FILTER (column_name = 'order_id') AS record_key,
    to_json(map(list(column_name ORDER BY place), list(restored ORDER BY place)))::VARCHAR AS record_value
FROM (
    SELECT *,
        json_extract_string(members, [name FOR name IN json_keys(members) IF lower(name) = column_name][-1]) AS given,
        coalesce(given, CASE WHEN column_name = 'order_id' THEN record_key END) AS restored
    FROM rejected_objects JOIN lake_columns USING (topic)
)
GROUP BY topic, msg_time, msg_partition, msg_offset, element
HAVING count(given) > 0 AND NOT bool_or(list_contains(required, column_name) AND restored IS NULL)
QUALIFY element = min(element) OVER (PARTITION BY topic, msg_time, msg_partition, msg_offset, record_value)
