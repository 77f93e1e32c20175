SELECT dept_id, if(count(*) > 3, 'gives', 'takes') AS side, abs(count(*) - 3) AS projects
FROM dept_project
GROUP BY dept_id
HAVING count(*) <> 3
