SELECT * FROM employee WHERE weekly_hours > 35 OR (weekly_hours = 35 AND salary < 1999)
