SELECT e.emp_id, e.weekly_hours AS contracted_hours, 35 AS max_hours FROM employee e
