WITH members AS (
    SELECT *, (SELECT sum(hours) FROM work_assignment a WHERE a.emp_id = e.emp_id) AS total
    FROM employee e
)
SELECT d.dept_id, d.head_id, count(m.emp_id) AS member_count, max(m.salary) AS top_salary,
       coalesce(sum(m.weekly_hours), 0)::BIGINT AS capacity_hours,
       coalesce(sum(m.total), 0)::BIGINT AS assigned_hours,
       count(*) FILTER (m.total > m.weekly_hours) AS overloaded_members,
       (SELECT count(*) FROM dept_project l WHERE l.dept_id = d.dept_id) AS link_count,
       count(*) FILTER (m.emp_id <> h.emp_id AND m.salary >= h.salary) > 0 AS head_outearned
FROM department d
LEFT JOIN members m ON m.dept_id = d.dept_id
LEFT JOIN employee h ON h.emp_id = d.head_id
GROUP BY d.dept_id, d.head_id
