SELECT DISTINCT change_id, stmt_id, emp_id, old_row.weekly_hours AS old_weekly_hours,
       new_row.weekly_hours AS new_weekly_hours, 'HOURS_INCREASE' AS reason, -20002 AS code
FROM row_change
WHERE table_name = 'employee' AND op = 'update' AND list_contains(set_columns, 'weekly_hours')
  AND new_row.weekly_hours > old_row.weekly_hours
