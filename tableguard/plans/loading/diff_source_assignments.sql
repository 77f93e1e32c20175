WITH upstream AS (
    SELECT emp_id, proj_id, count(*) AS versions, min(hours) AS hours
    FROM (SELECT DISTINCT * FROM src_assignment WHERE emp_id IS NOT NULL AND proj_id IS NOT NULL)
    GROUP BY emp_id, proj_id
)
SELECT emp_id, proj_id,
       CASE WHEN versions > 1 THEN 'conflict'
            WHEN a.emp_id IS NULL THEN 'insert'
            WHEN versions IS NULL THEN 'delete'
            WHEN a.hours IS DISTINCT FROM s.hours THEN 'update' END AS op,
       a.hours AS old_hours,
       CASE WHEN versions = 1 THEN s.hours END AS new_hours
FROM work_assignment a FULL JOIN upstream s USING (emp_id, proj_id)
WHERE op IS NOT NULL
