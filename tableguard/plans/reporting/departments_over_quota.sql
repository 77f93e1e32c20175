SELECT dept_id, count(*) AS link_count FROM dept_project GROUP BY dept_id HAVING link_count > 3
