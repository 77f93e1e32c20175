SELECT emp_id, emp_name,
       CASE WHEN hit THEN 35 ELSE weekly_hours END AS weekly_hours,
       dept_id,
       CAST(CASE WHEN hit THEN salary + 100 * (35 - weekly_hours::BIGINT) ELSE salary END
            AS DECIMAL(14, 2)) AS salary,
       hit AS "matched"
FROM (SELECT *, (weekly_hours > 35 OR salary < 1999) IS TRUE AS hit FROM employee)
