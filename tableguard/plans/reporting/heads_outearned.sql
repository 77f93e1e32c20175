SELECT d.dept_id, d.head_id, h.salary AS head_salary, max(m.salary) AS top_member_salary
FROM department d
JOIN employee h ON h.emp_id = d.head_id
JOIN employee m ON m.dept_id = d.dept_id AND m.emp_id <> d.head_id
GROUP BY ALL
HAVING head_salary <= top_member_salary
