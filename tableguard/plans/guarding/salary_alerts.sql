SELECT DISTINCT change_id, emp_id, new_row.emp_name, new_row.weekly_hours, dept_id, new_row.salary
FROM row_change
WHERE table_name = 'employee' AND new_row.salary > 5000
  AND (op = 'insert' OR (op = 'update' AND list_contains(set_columns, 'salary')))
