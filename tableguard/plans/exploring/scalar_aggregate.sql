SELECT count(*) AS employee_count, sum(salary)::DECIMAL(22, 2) AS payroll,
       max(weekly_hours) AS longest_week
FROM employee
WHERE weekly_hours > 35
