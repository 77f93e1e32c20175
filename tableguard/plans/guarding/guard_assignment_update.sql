WITH edits AS (
    SELECT stmt_id, emp_id, proj_id, new_row.hours AS hours, change_id
    FROM row_change JOIN work_assignment USING (emp_id, proj_id)
    WHERE table_name = 'work_assignment' AND op = 'update'
    QUALIFY row_number() OVER (PARTITION BY stmt_id, emp_id, proj_id ORDER BY change_id DESC) = 1
),
totals AS (
    SELECT stmt_id, emp_id,
           coalesce(sum(if(change_id IS NULL, a.hours, edits.hours)), 0)::BIGINT AS total_hours
    FROM (SELECT DISTINCT stmt_id, emp_id FROM edits)
    JOIN work_assignment a USING (emp_id)
    LEFT JOIN edits USING (stmt_id, emp_id, proj_id)
    GROUP BY stmt_id, emp_id
)
SELECT stmt_id, emp_id, weekly_hours, total_hours, 'OVER_CAPACITY' AS reason, -20006 AS code,
       concat('Employee ', emp_id, ' would be booked beyond their week') AS message
FROM totals JOIN employee USING (emp_id)
WHERE total_hours > weekly_hours
