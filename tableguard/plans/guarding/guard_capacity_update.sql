WITH loads AS (SELECT emp_id, sum(hours)::BIGINT AS total FROM work_assignment GROUP BY emp_id)
SELECT DISTINCT change_id, stmt_id, emp_id, new_row.weekly_hours AS new_weekly_hours,
       coalesce(total, 0) AS total_hours, 'CAPACITY_BELOW_LOAD' AS reason, -20007 AS code
FROM row_change LEFT JOIN loads USING (emp_id)
WHERE table_name = 'employee' AND op = 'update' AND list_contains(set_columns, 'weekly_hours')
  AND emp_id IS NOT NULL AND coalesce(total, 0) > new_row.weekly_hours
