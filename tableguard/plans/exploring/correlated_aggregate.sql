SELECT dept_id, proj_id,
       (SELECT count(*) FROM dept_project o WHERE o.dept_id = l.dept_id) AS link_count,
       (SELECT max(salary) FROM employee e WHERE e.dept_id = l.dept_id) AS top_salary
FROM dept_project l
