SELECT * FROM employee WHERE emp_id IN (SELECT lead_id FROM project)
