SELECT emp_id, emp_name, weekly_hours, dept_id, 'CHECK_FAILED' AS reason
FROM src_employee
WHERE weekly_hours > 35
