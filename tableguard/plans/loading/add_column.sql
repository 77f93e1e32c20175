SELECT emp_id, emp_name, weekly_hours, dept_id, NULL::DECIMAL(12, 2) AS salary FROM src_employee
