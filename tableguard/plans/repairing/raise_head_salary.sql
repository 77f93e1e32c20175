WITH judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM department d JOIN employee m USING (dept_id)
        WHERE d.head_id = e.emp_id AND m.emp_id <> e.emp_id AND m.salary >= e.salary
    ) AS raised
    FROM employee e
)
SELECT * REPLACE ((salary + if(raised, 500, 0))::DECIMAL(14, 2) AS salary) FROM judged
