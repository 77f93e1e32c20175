SELECT e.emp_id, count(d.dept_id) AS match_count,
       CASE match_count WHEN 0 THEN 'NO_DATA_FOUND' WHEN 1 THEN 'FOUND' ELSE 'TOO_MANY_ROWS' END
           AS outcome,
       CASE WHEN match_count = 1 THEN min(d.dept_id) END AS dept_id,
       CASE WHEN match_count = 1 THEN min(d.dept_name) END AS dept_name
FROM employee e LEFT JOIN department d ON d.head_id = e.emp_id
GROUP BY e.emp_id
