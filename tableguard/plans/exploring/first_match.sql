SELECT emp_id, salary,
       CASE WHEN salary >= 3500 THEN 'head'
            WHEN salary >= 2500 THEN 'lead'
            WHEN salary >= 1999 THEN 'staff'
            ELSE 'none' END AS pay_band
FROM employee
