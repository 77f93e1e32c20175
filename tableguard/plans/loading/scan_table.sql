SELECT emp_id, emp_name, weekly_hours, dept_id FROM src_employee
