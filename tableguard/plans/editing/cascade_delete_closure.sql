WITH RECURSIVE
edges(child_table, child_id, parent_table, parent_id) AS (
    SELECT 'employee', emp_id, 'department', dept_id FROM employee
    UNION ALL SELECT 'department', dept_id, 'employee', head_id FROM department
    UNION ALL SELECT 'project', proj_id, 'employee', lead_id FROM project
),
requested AS (
    SELECT DISTINCT child_table AS table_name, child_id AS id
    FROM edges JOIN row_change c
      ON c.op = 'delete' AND c.table_name = child_table
     AND child_id = CASE c.table_name WHEN 'employee' THEN c.emp_id
                                      WHEN 'department' THEN c.dept_id ELSE c.proj_id END
),
-- Each of these rows has one parent, so a walk that stops at requested rows visits it once.
doomed(table_name, id, depth) AS (
    SELECT table_name, id, 0 FROM requested
    UNION ALL
    SELECT child_table, child_id, depth + 1
    FROM doomed JOIN edges ON parent_table = table_name AND parent_id = id
    WHERE NOT EXISTS (FROM requested r WHERE r.table_name = child_table AND r.id = child_id)
)
SELECT table_name,
       CASE table_name WHEN 'employee' THEN id END AS emp_id,
       CASE table_name WHEN 'department' THEN id END AS dept_id,
       CASE table_name WHEN 'project' THEN id END AS proj_id,
       depth
FROM doomed
UNION ALL
SELECT 'work_assignment', a.emp_id, NULL, a.proj_id, least(e.depth, p.depth) + 1
FROM work_assignment a
LEFT JOIN doomed e ON e.table_name = 'employee' AND e.id = a.emp_id
LEFT JOIN doomed p ON p.table_name = 'project' AND p.id = a.proj_id
WHERE coalesce(e.depth, p.depth) IS NOT NULL
UNION ALL
SELECT 'dept_project', NULL, l.dept_id, l.proj_id, least(d.depth, p.depth) + 1
FROM dept_project l
LEFT JOIN doomed d ON d.table_name = 'department' AND d.id = l.dept_id
LEFT JOIN doomed p ON p.table_name = 'project' AND p.id = l.proj_id
WHERE coalesce(d.depth, p.depth) IS NOT NULL
