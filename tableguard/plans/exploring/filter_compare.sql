SELECT * FROM employee WHERE salary > 5000
