SELECT emp_id, total_hours
FROM (SELECT emp_id, sum(hours)::BIGINT AS total_hours FROM work_assignment GROUP BY emp_id) loads
WHERE total_hours = (SELECT weekly_hours FROM employee e WHERE e.emp_id = loads.emp_id)
