SELECT emp_id, (salary + 500)::DECIMAL(13, 2) AS raised_salary,
       35 - weekly_hours::BIGINT AS hours_below_limit
FROM employee
