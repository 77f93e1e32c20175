SELECT dept_id, count(*) AS link_count
FROM dept_project
GROUP BY dept_id
HAVING count(*) < 3
ORDER BY dept_id
LIMIT 1
