SELECT emp_id, salary,
       salary - (SELECT max(salary) FROM employee JOIN project ON lead_id = emp_id) AS margin
FROM employee
WHERE emp_id IN (SELECT head_id FROM department)
