SELECT emp_id, proj_id, hours
FROM work_assignment a
WHERE NOT EXISTS (SELECT 1 FROM employee e WHERE e.emp_id = a.emp_id)
   OR EXISTS (SELECT 1 FROM project p WHERE p.lead_id = a.emp_id)
   OR EXISTS (SELECT 1 FROM department d WHERE d.head_id = a.emp_id)
