WITH stored(table_name, row_key) AS (
    SELECT 'employee', [emp_id] FROM employee
    UNION ALL SELECT 'department', [dept_id] FROM department
    UNION ALL SELECT 'project', [proj_id] FROM project
    UNION ALL SELECT 'work_assignment', [emp_id, proj_id] FROM work_assignment
    UNION ALL SELECT 'dept_project', [dept_id, proj_id] FROM dept_project
),
changes AS (
    SELECT DISTINCT change_id, stmt_id, table_name, op,
           CASE table_name WHEN 'employee' THEN [emp_id] WHEN 'department' THEN [dept_id]
                           WHEN 'project' THEN [proj_id]
                           WHEN 'work_assignment' THEN [emp_id, proj_id]
                           WHEN 'dept_project' THEN [dept_id, proj_id] END AS row_key
    FROM row_change
)
SELECT stmt_id, count(*) AS change_count,
       count(c.row_key) FILTER (op = 'insert')
       + count(DISTINCT (s.table_name, s.row_key)) FILTER (op <> 'insert' AND s.row_key IS NOT NULL)
           AS rows_affected,
       rows_affected = 0 AS not_found
FROM changes c LEFT JOIN stored s ON s.table_name = c.table_name AND s.row_key = c.row_key
GROUP BY stmt_id
