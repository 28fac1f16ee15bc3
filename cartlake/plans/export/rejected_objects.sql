-- The JSON objects in rejected records: the payload itself, or each element of an array of objects.
-- uses: judged_records
SELECT topic, msg_time, msg_partition, msg_offset, record_key, required,
    (generate_subscripts(objects, 1) - 1)::INTEGER AS element, unnest(objects) AS members
FROM (
    SELECT *, CASE WHEN doc IS NOT NULL THEN [doc::JSON] WHEN json_valid(payload) THEN payload -> '$[*]' END AS objects
    FROM judged_records
    WHERE len(lacking) > 0
)
WHERE list_bool_and([json_type(found) IN ('OBJECT', 'NULL') FOR found IN objects])
