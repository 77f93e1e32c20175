SELECT dept_id, count(*) AS member_count FROM employee GROUP BY dept_id
