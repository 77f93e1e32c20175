WITH writes AS (
    SELECT emp_id, proj_id, new_row.hours, change_id, op
    FROM row_change
    WHERE table_name = 'work_assignment' AND emp_id IS NOT NULL AND proj_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id, proj_id ORDER BY change_id DESC) = 1
)
SELECT emp_id, proj_id, hours, change_id AS last_change_id FROM writes WHERE op <> 'delete'
UNION ALL
SELECT emp_id, proj_id, hours, NULL FROM work_assignment ANTI JOIN writes USING (emp_id, proj_id)
