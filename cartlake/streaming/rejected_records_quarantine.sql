-- uses: judged_records
SELECT topic, msg_partition, msg_offset, msg_time,
    CASE WHEN coalesce(payload, '') = '' THEN 'empty' WHEN doc IS NULL THEN 'malformed' ELSE 'missing_required' END
        AS reason,
    CASE WHEN doc IS NOT NULL THEN array_to_string(lacking, ',') END AS missing_fields,
    payload
FROM judged_records
WHERE len(lacking) > 0
