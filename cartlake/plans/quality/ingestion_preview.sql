-- uses: lake_columns, stored_and_arriving_rows
SELECT table_name, count(kind) AS arriving_rows, count(*) FILTER (kind = 'lake copy') AS lake_copies,
    count(*) FILTER (kind = 'resent') AS resent_rows, count(*) FILTER (kind = 'restated') AS restated_rows,
    count(*) FILTER (kind = 'new') AS new_keys
FROM (SELECT DISTINCT topic AS table_name FROM lake_columns)
LEFT JOIN (
    SELECT table_name, CASE
        WHEN bool_or(NOT arriving) OVER (PARTITION BY table_name, version) THEN 'lake copy'
        WHEN row_number() OVER (PARTITION BY table_name, version) > 1 THEN 'resent'
        WHEN rank() OVER (PARTITION BY table_name, key ORDER BY arriving, version) > 1 THEN 'restated'
        ELSE 'new'
    END AS kind
    FROM stored_and_arriving_rows
    QUALIFY arriving
) USING (table_name)
GROUP BY table_name
