WITH writes AS (
    SELECT stmt_id, emp_id, dept_id, new_row.salary AS salary
    FROM row_change
    WHERE table_name = 'employee' AND emp_id IS NOT NULL
      AND (op = 'insert' OR (op = 'update' AND list_contains(set_columns, 'salary')))
    QUALIFY row_number() OVER (PARTITION BY stmt_id, emp_id ORDER BY change_id DESC) = 1
),
members AS (
    SELECT * FROM writes WHERE dept_id IS NOT NULL
    UNION ALL
    SELECT stmt_id, emp_id, dept_id, salary
    FROM (SELECT DISTINCT stmt_id, dept_id FROM writes)
    JOIN employee USING (dept_id)
    ANTI JOIN writes USING (stmt_id, emp_id)
),
outearned AS (
    SELECT stmt_id, h.emp_id AS head_id, dept_id, h.salary AS head_salary,
           max(o.salary) AS top_peer_salary
    FROM members h JOIN members o USING (stmt_id, dept_id)
    WHERE h.emp_id IN (SELECT head_id FROM department) AND o.emp_id <> h.emp_id
    GROUP BY ALL
    HAVING h.salary <= max(o.salary)
)
SELECT *, 'HEAD_OUTEARNED' AS reason,
       if(count(*) OVER (PARTITION BY stmt_id) = 1, -20009, -20010) AS code
FROM outearned
