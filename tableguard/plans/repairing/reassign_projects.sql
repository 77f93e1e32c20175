WITH sizes AS (SELECT dept_id, count(*) AS links FROM dept_project GROUP BY dept_id)
SELECT dept_id AS old_dept_id, proj_id, links > 3 AS moved,
       CASE WHEN moved THEN (SELECT min(dept_id) FROM sizes WHERE links < 3) END AS target_dept_id
FROM dept_project JOIN sizes USING (dept_id)
