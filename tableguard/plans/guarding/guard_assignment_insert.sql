WITH added AS (
    SELECT stmt_id, emp_id, sum(new_row.hours)::BIGINT AS added_hours
    FROM (SELECT DISTINCT * FROM row_change WHERE table_name = 'work_assignment' AND op = 'insert')
    GROUP BY stmt_id, emp_id
),
loads AS (SELECT emp_id, sum(hours)::BIGINT AS total FROM work_assignment GROUP BY emp_id)
SELECT stmt_id, emp_id, weekly_hours, coalesce(total, 0) AS stored_hours, added_hours,
       'OVER_CAPACITY' AS reason, -20005 AS code
FROM added JOIN employee USING (emp_id) LEFT JOIN loads USING (emp_id)
WHERE coalesce(total, 0) + added_hours > weekly_hours
