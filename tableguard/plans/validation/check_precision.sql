SELECT 'src_employee' AS table_name, 'weekly_hours' AS column_name, emp_id, NULL::BIGINT AS proj_id,
       weekly_hours::DECIMAL(18, 2) AS bad_value, 2 AS max_digits
FROM src_employee WHERE weekly_hours NOT BETWEEN -99 AND 99
UNION ALL
SELECT 'src_assignment', 'hours', emp_id, proj_id, hours, 2
FROM src_assignment WHERE hours NOT BETWEEN -99 AND 99
UNION ALL
SELECT 'proc_call', 'salary', emp_id, proj_id, salary, 10
FROM proc_call WHERE abs(salary) >= 10000000000
