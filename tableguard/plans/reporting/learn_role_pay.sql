WITH people AS (
    SELECT *, CASE WHEN emp_id IN (SELECT head_id FROM department) THEN 'head'
                   WHEN emp_id IN (SELECT lead_id FROM project) THEN 'lead'
                   ELSE 'staff' END AS staff_role
    FROM employee
),
fits AS (
    SELECT staff_role, avg(salary) AS mean_salary, count(DISTINCT weekly_hours) > 1 AS varies,
           regr_slope(salary, weekly_hours) AS slope,
           regr_intercept(salary, weekly_hours) AS intercept
    FROM people
    WHERE salary IS NOT NULL AND weekly_hours IS NOT NULL
    GROUP BY staff_role
)
SELECT emp_id, staff_role, salary,
       if(varies AND weekly_hours IS NOT NULL, intercept + slope * weekly_hours, mean_salary)
           AS expected_salary
FROM people LEFT JOIN fits USING (staff_role)
