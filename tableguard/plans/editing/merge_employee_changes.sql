WITH RECURSIVE
changes AS (
    SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY change_id) AS n
    FROM (SELECT DISTINCT * FROM row_change WHERE table_name = 'employee' AND emp_id IS NOT NULL)
),
versions(emp_id, n, present, emp_name, weekly_hours, dept_id, salary) AS (
    SELECT emp_id, 0::BIGINT, e.emp_id IS NOT NULL, emp_name, weekly_hours, dept_id, salary
    FROM employee e FULL JOIN (SELECT DISTINCT emp_id FROM changes) USING (emp_id)
    UNION ALL
    SELECT emp_id, n,
           CASE op WHEN 'insert' THEN true WHEN 'delete' THEN false ELSE present END,
           if(list_contains(assigned, 'emp_name'), new_row.emp_name, emp_name),
           if(list_contains(assigned, 'weekly_hours'), new_row.weekly_hours, weekly_hours),
           if(list_contains(assigned, 'dept_id'), new_dept_id, dept_id),
           if(list_contains(assigned, 'salary'), new_row.salary, salary)
    FROM (
        SELECT v.* REPLACE (c.n AS n), op, new_row, c.dept_id AS new_dept_id,
               CASE WHEN op = 'update' THEN set_columns
                    WHEN op = 'insert' AND NOT present
                        THEN ['emp_name', 'weekly_hours', 'dept_id', 'salary'] END AS assigned
        FROM versions v JOIN changes c ON c.emp_id = v.emp_id AND c.n = v.n + 1
    )
)
SELECT emp_id, emp_name, weekly_hours, dept_id, salary
FROM versions
QUALIFY n = max(n) OVER (PARTITION BY emp_id) AND present
