SELECT emp_id, emp_name, weekly_hours, dept_id,
       CASE WHEN emp_id IN (SELECT head_id FROM department) THEN 3500
            WHEN emp_id IN (SELECT lead_id FROM project) THEN 2500
            ELSE 1999 END::DECIMAL(12, 2) AS salary
FROM employee
