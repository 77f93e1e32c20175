WITH writes AS (
    SELECT stmt_id, emp_id, dept_id, new_row.salary AS salary
    FROM row_change
    WHERE table_name = 'employee' AND emp_id IS NOT NULL
      AND (op = 'insert' OR (op = 'update' AND list_contains(set_columns, 'salary')))
    QUALIFY row_number() OVER (PARTITION BY stmt_id, emp_id ORDER BY change_id DESC) = 1
),
heads AS (SELECT * FROM writes WHERE emp_id IN (SELECT head_id FROM department)),
compared AS (
    SELECT stmt_id, emp_id, salary AS new_salary,
           greatest(
               (SELECT max(o.salary) FROM writes o JOIN department d USING (dept_id)
                WHERE o.stmt_id = h.stmt_id AND d.head_id = h.emp_id AND o.emp_id <> h.emp_id),
               (SELECT max(o.salary) FROM employee o JOIN department d USING (dept_id)
                WHERE d.head_id = h.emp_id
                  AND o.emp_id NOT IN (SELECT emp_id FROM writes w WHERE w.stmt_id = h.stmt_id))
           ) AS top_staff_salary,
           greatest(
               (SELECT max(o.salary) FROM writes o JOIN project ON lead_id = o.emp_id
                WHERE o.stmt_id = h.stmt_id AND o.emp_id <> h.emp_id),
               (SELECT max(o.salary) FROM employee o JOIN project ON lead_id = o.emp_id
                WHERE o.emp_id NOT IN (SELECT emp_id FROM writes w WHERE w.stmt_id = h.stmt_id))
           ) AS top_lead_salary
    FROM heads h
)
SELECT *, 'HEAD_OUTEARNED' AS reason, -20010 AS code
FROM compared
WHERE new_salary <= top_staff_salary OR new_salary <= top_lead_salary
