WITH loads AS (SELECT emp_id, sum(hours) AS total FROM work_assignment GROUP BY emp_id)
SELECT emp_id, emp_name, weekly_hours + if(total > weekly_hours, 1, 0) AS weekly_hours, dept_id,
       salary
FROM employee LEFT JOIN loads USING (emp_id)
