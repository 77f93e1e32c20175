SELECT emp_id, proj_id,
       hours - if(sum(hours) OVER (PARTITION BY emp_id) > weekly_hours, 1, 0) AS hours
FROM work_assignment LEFT JOIN employee USING (emp_id)
