SELECT emp_id, dept_id, salary,
       (SELECT max(salary) FROM employee o WHERE o.dept_id = e.dept_id AND o.emp_id <> e.emp_id)
           AS top_other_salary
FROM employee e
