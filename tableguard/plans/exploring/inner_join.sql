SELECT emp_id, emp_name, proj_id, proj_name, hours
FROM work_assignment JOIN employee USING (emp_id) JOIN project USING (proj_id)
