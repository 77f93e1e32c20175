SELECT dept_id, count(*) AS link_count, 3 - count(*) AS free_slots
FROM dept_project
GROUP BY dept_id
HAVING free_slots > 0
