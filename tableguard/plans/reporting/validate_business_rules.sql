WITH leads AS (SELECT * FROM employee WHERE emp_id IN (SELECT lead_id FROM project)),
ceilings(rule_name, subject_id, observed, limit_value) AS (
    SELECT 'max_weekly_hours', emp_id, weekly_hours, 35 FROM employee
    UNION ALL
    SELECT 'capacity', emp_id, sum(hours)::BIGINT, weekly_hours
    FROM employee JOIN work_assignment USING (emp_id) GROUP BY ALL
    UNION ALL SELECT 'lead_quota', lead_id, count(lead_id), 3 FROM project GROUP BY ALL
    UNION ALL SELECT 'department_quota', dept_id, count(*), 3 FROM dept_project GROUP BY ALL
),
floors(rule_name, subject_id, observed, limit_value) AS (
    SELECT 'head_over_staff', d.dept_id, h.salary, max(m.salary)
    FROM department d
    JOIN employee h ON h.emp_id = d.head_id
    JOIN employee m ON m.dept_id = d.dept_id AND m.emp_id <> d.head_id
    GROUP BY ALL
    UNION ALL
    SELECT 'head_over_leads', emp_id, salary,
           (SELECT max(salary) FROM leads WHERE leads.emp_id <> e.emp_id)
    FROM employee e WHERE emp_id IN (SELECT head_id FROM department)
)
SELECT rule_name, subject_id, observed::DECIMAL(21, 2) AS observed,
       limit_value::DECIMAL(21, 2) AS limit_value
FROM (
    SELECT * FROM ceilings WHERE observed > limit_value
    UNION ALL SELECT * FROM floors WHERE observed <= limit_value
)
