SELECT *
FROM employee e
WHERE EXISTS (SELECT 1 FROM department d WHERE d.head_id = e.emp_id AND d.dept_id = e.dept_id)
