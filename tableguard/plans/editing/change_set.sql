WITH stored AS (
    SELECT emp_id, dept_id, struct_pack(emp_name, weekly_hours, dept_id, salary) AS row_0,
           emp_id IN (SELECT lead_id FROM project) AS leads,
           emp_id IN (SELECT head_id FROM department) AS heads
    FROM employee
),
versions AS (
    SELECT *,
           if(leads, struct_update(row_0, salary := 2500::DECIMAL(12, 2)), row_0) AS row_1,
           if(heads, struct_update(row_1, salary := 3500::DECIMAL(12, 2)), row_1) AS row_2
    FROM stored
)
SELECT 1 AS stmt_no, emp_id, 'update' AS op, row_0 AS old_row, row_1 AS new_row, true AS sets_salary
FROM versions WHERE leads
UNION ALL SELECT 2, emp_id, 'update', row_1, row_2, true FROM versions WHERE heads
UNION ALL SELECT 3, emp_id, 'delete', row_2, NULL, false FROM versions WHERE dept_id IS NULL
