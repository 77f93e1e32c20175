SELECT emp_id, emp_name, weekly_hours, dept_id, salary, false AS appended FROM employee
UNION ALL
SELECT emp_id, emp_name, weekly_hours, dept_id, NULL, true
FROM src_employee s
WHERE NOT EXISTS (SELECT 1 FROM employee e WHERE e.emp_id = s.emp_id)
