SELECT 'employee' AS table_name, count(*) AS row_count FROM employee
UNION ALL SELECT 'department', count(*) FROM department
UNION ALL SELECT 'project', count(*) FROM project
UNION ALL SELECT 'work_assignment', count(*) FROM work_assignment
UNION ALL SELECT 'dept_project', count(*) FROM dept_project
