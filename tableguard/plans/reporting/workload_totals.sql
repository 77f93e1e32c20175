SELECT emp_id, weekly_hours,
       (SELECT sum(hours) FROM work_assignment a WHERE a.emp_id = e.emp_id)::BIGINT AS total_hours
FROM employee e
