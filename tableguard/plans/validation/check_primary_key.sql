WITH ids(table_name, key_value, row_count, distinct_rows) AS (
    SELECT 'src_employee', emp_id, count(*), count(DISTINCT t) FROM src_employee t GROUP BY ALL
    UNION ALL
    SELECT 'src_department', dept_id, count(*), count(DISTINCT t) FROM src_department t GROUP BY ALL
    UNION ALL
    SELECT 'src_project', proj_id, count(*), count(DISTINCT t) FROM src_project t GROUP BY ALL
)
SELECT table_name, key_value, if(key_value IS NULL, 'NULL_KEY', 'DUPLICATE_KEY') AS reason,
       row_count, distinct_rows
FROM ids
WHERE key_value IS NULL OR row_count > 1
