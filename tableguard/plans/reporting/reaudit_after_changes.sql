WITH week_writes AS (
    SELECT emp_id, new_row.weekly_hours, op
    FROM row_change
    WHERE table_name = 'employee' AND emp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY change_id DESC) = 1
),
hour_writes AS (
    SELECT emp_id, proj_id, new_row.hours, op
    FROM row_change
    WHERE table_name = 'work_assignment' AND emp_id IS NOT NULL AND proj_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY emp_id, proj_id ORDER BY change_id DESC) = 1
),
new_weeks AS (
    SELECT emp_id, weekly_hours FROM employee ANTI JOIN week_writes USING (emp_id)
    UNION ALL SELECT emp_id, weekly_hours FROM week_writes WHERE op <> 'delete'
),
new_hours AS (
    SELECT emp_id, hours FROM work_assignment ANTI JOIN hour_writes USING (emp_id, proj_id)
    UNION ALL SELECT emp_id, hours FROM hour_writes WHERE op <> 'delete'
),
earlier AS (
    SELECT emp_id, (sum(hours) - weekly_hours)::BIGINT AS excess_before
    FROM employee JOIN work_assignment USING (emp_id)
    GROUP BY emp_id, weekly_hours
    HAVING excess_before > 0
),
later AS (
    SELECT emp_id, (sum(hours) - weekly_hours)::BIGINT AS excess_after
    FROM new_weeks JOIN new_hours USING (emp_id)
    GROUP BY emp_id, weekly_hours
    HAVING excess_after > 0
)
SELECT emp_id,
       CASE WHEN excess_before IS NULL THEN 'OPENED' WHEN excess_after IS NULL THEN 'CLOSED'
            ELSE 'STILL_OPEN' END AS finding,
       excess_before, excess_after
FROM earlier FULL JOIN later USING (emp_id)
WHERE emp_id IN (SELECT emp_id FROM week_writes UNION SELECT emp_id FROM hour_writes)
