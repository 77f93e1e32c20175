WITH updates AS (
    SELECT emp_id, proj_id, new_row.hours AS hours, change_id
    FROM row_change
    WHERE table_name = 'work_assignment' AND op = 'update'
    QUALIFY row_number() OVER (PARTITION BY emp_id, proj_id ORDER BY change_id DESC) = 1
)
SELECT emp_id, proj_id, if(change_id IS NULL, a.hours, u.hours) AS hours, change_id
FROM work_assignment a LEFT JOIN updates u USING (emp_id, proj_id)
