SELECT h.emp_id, dept_id, h.salary, max(o.salary) AS top_peer_salary
FROM employee h JOIN employee o USING (dept_id)
WHERE h.emp_id IN (SELECT head_id FROM department) AND o.emp_id <> h.emp_id
GROUP BY ALL
HAVING h.salary <= top_peer_salary
