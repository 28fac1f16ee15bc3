-- uses: lake_columns, judged_records
WITH members AS (
    SELECT topic, column_name, doc, json_extract_string(doc, column_name) AS member,
        CASE column_type
            WHEN 'INTEGER' THEN TRY_CAST(regexp_extract(member, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER)
            WHEN 'DOUBLE' THEN TRY_CAST(member AS DOUBLE)
            ELSE epoch(TRY_CAST(trim(member) AS TIMESTAMPTZ))
        END AS typed
    FROM lake_columns LEFT JOIN (FROM judged_records WHERE len(lacking) = 0) USING (topic)
    WHERE column_type <> 'VARCHAR'
)
SELECT topic, column_name,
    count(doc) FILTER (member IS NULL) AS missing_count,
    count(*) FILTER (member = '') AS empty_count,
    count(*) FILTER (member <> '' AND typed IS NULL) AS failed_count,
    count(*) FILTER (NOT isfinite(typed)) AS non_finite_count,
    count(*) FILTER (isfinite(typed)) AS typed_count
FROM members
GROUP BY ALL
