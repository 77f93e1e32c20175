SELECT emp_id, concat('Employee ', emp_id, ' (', emp_name, '): ', weekly_hours, ' h') AS notice
FROM employee
