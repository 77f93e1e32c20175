SELECT emp_id, weekly_hours, proj_id, hours FROM employee LEFT JOIN work_assignment USING (emp_id)
