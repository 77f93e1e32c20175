WITH usable AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM src_employee WHERE emp_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY emp_id) = 1
)
SELECT s.emp_id, s.emp_name, s.weekly_hours, s.dept_id, e.salary,
       CASE WHEN e.emp_id IS NULL THEN 'inserted'
            WHEN s.emp_name IS DISTINCT FROM e.emp_name OR s.dept_id IS DISTINCT FROM e.dept_id
              OR s.weekly_hours IS DISTINCT FROM e.weekly_hours THEN 'updated'
            ELSE 'unchanged' END AS action
FROM usable s LEFT JOIN employee e ON e.emp_id = s.emp_id
UNION ALL
SELECT emp_id, emp_name, weekly_hours, dept_id, salary, 'kept'
FROM employee ANTI JOIN usable USING (emp_id)
