WITH facts AS (
    SELECT DISTINCT change_id, table_name, op,
           CASE table_name WHEN 'employee' THEN e.emp_id WHEN 'department' THEN d.dept_id
                           WHEN 'project' THEN p.proj_id WHEN 'work_assignment' THEN a.emp_id
                           ELSE l.dept_id END IS NOT NULL AS is_stored,
           CASE table_name WHEN 'employee' THEN c.emp_id IS NULL
                           WHEN 'department' THEN c.dept_id IS NULL
                           WHEN 'project' THEN c.proj_id IS NULL
                           WHEN 'work_assignment' THEN c.emp_id IS NULL OR c.proj_id IS NULL
                           ELSE c.dept_id IS NULL OR c.proj_id IS NULL END AS null_key,
           CASE table_name
               WHEN 'employee' THEN c.dept_id IS DISTINCT FROM d.dept_id
               WHEN 'department' THEN c.head_id IS DISTINCT FROM head.emp_id
               WHEN 'project' THEN c.lead_id IS DISTINCT FROM leader.emp_id
               WHEN 'work_assignment'
                   THEN c.emp_id IS DISTINCT FROM e.emp_id OR c.proj_id IS DISTINCT FROM p.proj_id
               ELSE c.dept_id IS DISTINCT FROM d.dept_id OR c.proj_id IS DISTINCT FROM p.proj_id
           END AS dangling,
           CASE table_name
               WHEN 'employee' THEN c.emp_id IN (
                   SELECT head_id FROM department UNION SELECT lead_id FROM project
                   UNION SELECT emp_id FROM work_assignment)
               WHEN 'department' THEN c.dept_id IN (
                   SELECT dept_id FROM employee UNION SELECT dept_id FROM dept_project)
               WHEN 'project' THEN c.proj_id IN (
                   SELECT proj_id FROM work_assignment UNION SELECT proj_id FROM dept_project)
           END AS has_children
    FROM row_change c
    LEFT JOIN employee e ON e.emp_id = c.emp_id
    LEFT JOIN employee head ON head.emp_id = c.head_id
    LEFT JOIN employee leader ON leader.emp_id = c.lead_id
    LEFT JOIN department d ON d.dept_id = c.dept_id
    LEFT JOIN project p ON p.proj_id = c.proj_id
    LEFT JOIN work_assignment a ON a.emp_id = c.emp_id AND a.proj_id = c.proj_id
    LEFT JOIN dept_project l ON l.dept_id = c.dept_id AND l.proj_id = c.proj_id
    WHERE table_name IN ('employee', 'department', 'project', 'work_assignment', 'dept_project')
),
judged AS (
    SELECT *, CASE WHEN op <> 'insert' AND NOT is_stored THEN 'NOT_FOUND'
                   WHEN op = 'insert' AND null_key THEN 'NULL_KEY'
                   WHEN op = 'insert' AND is_stored THEN 'DUPLICATE_KEY'
                   WHEN op <> 'delete' AND dangling THEN 'MISSING_PARENT'
                   WHEN op = 'delete' AND has_children THEN 'STILL_REFERENCED' END AS reason
    FROM facts
)
SELECT change_id, table_name, op, reason IS NULL AS accepted, reason FROM judged
