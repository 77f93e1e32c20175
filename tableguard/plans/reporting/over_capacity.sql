SELECT emp_id, emp_name, weekly_hours, dept_id, salary, sum(hours)::BIGINT AS total_hours
FROM employee JOIN work_assignment USING (emp_id)
GROUP BY ALL
HAVING total_hours > weekly_hours
