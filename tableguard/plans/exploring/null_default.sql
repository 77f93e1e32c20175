SELECT emp_id,
       weekly_hours - coalesce(
           (SELECT sum(hours) FROM work_assignment a WHERE a.emp_id = e.emp_id), 0
       )::BIGINT AS free_hours
FROM employee e
