-- uses: lake_columns, topic_records
SELECT topic, column_name AS member_name, column_type IS NOT NULL AS declared, count(*) AS record_count,
    min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM (SELECT topic, msg_time, unnest(list_distinct(json_keys(doc))) AS column_name FROM topic_records)
LEFT JOIN lake_columns USING (topic, column_name)
GROUP BY ALL
