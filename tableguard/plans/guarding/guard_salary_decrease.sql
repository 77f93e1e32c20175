SELECT DISTINCT change_id, stmt_id, emp_id, old_row.salary AS old_salary,
       new_row.salary AS new_salary, 'SALARY_DECREASE' AS reason, -20001 AS code
FROM row_change
WHERE table_name = 'employee' AND op = 'update' AND list_contains(set_columns, 'salary')
  AND new_row.salary < old_row.salary
