WITH leads AS (SELECT * FROM employee WHERE emp_id IN (SELECT lead_id FROM project)),
heads AS (
    SELECT emp_id, salary,
           (SELECT max(salary) FROM leads WHERE leads.emp_id <> e.emp_id) AS top_lead_salary
    FROM employee e
    WHERE emp_id IN (SELECT head_id FROM department)
)
SELECT * FROM heads WHERE salary <= top_lead_salary
