WITH pairs(table_name, owner_id, proj_id) AS (
    SELECT 'src_assignment', emp_id, proj_id FROM src_assignment
    UNION ALL SELECT 'src_dept_project', dept_id, proj_id FROM src_dept_project
)
SELECT table_name, owner_id, proj_id,
       if(owner_id IS NULL OR proj_id IS NULL, 'NULL_KEY', 'DUPLICATE_KEY') AS reason,
       count(*) AS row_count
FROM pairs
GROUP BY ALL
HAVING reason = 'NULL_KEY' OR row_count > 1
