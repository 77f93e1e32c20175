WITH screened AS (
    SELECT DISTINCT seq, proc_name,
           CASE WHEN proc_name IN ('set_salary', 'set_weekly_hours')
                    THEN CASE WHEN e.emp_id IS NULL THEN 'NOT_FOUND' END
                WHEN proc_name = 'set_assignment_hours'
                    THEN CASE WHEN a.emp_id IS NULL THEN 'NOT_FOUND' END
                WHEN proc_name = 'create_employee'
                    THEN CASE WHEN c.emp_id IS NULL THEN 'NULL_KEY'
                              WHEN e.emp_id IS NOT NULL THEN 'DUPLICATE_KEY' END
                WHEN proc_name = 'add_department'
                    THEN CASE WHEN c.dept_id IS NULL THEN 'NULL_KEY'
                              WHEN d.dept_id IS NOT NULL THEN 'DUPLICATE_KEY' END
                WHEN proc_name = 'add_assignment'
                    THEN CASE WHEN c.emp_id IS NULL OR c.proj_id IS NULL THEN 'NULL_KEY'
                              WHEN a.emp_id IS NOT NULL THEN 'DUPLICATE_KEY' END
                ELSE 'UNKNOWN_PROCEDURE' END AS reason
    FROM proc_call c
    LEFT JOIN employee e ON e.emp_id = c.emp_id
    LEFT JOIN department d ON d.dept_id = c.dept_id
    LEFT JOIN work_assignment a ON a.emp_id = c.emp_id AND a.proj_id = c.proj_id
)
SELECT seq, proc_name, reason,
       CASE WHEN reason = 'NOT_FOUND' THEN if(proc_name = 'set_assignment_hours', -20105, -20101)
            WHEN reason = 'DUPLICATE_KEY' AND proc_name = 'create_employee' THEN -20101
            ELSE -20999 END AS code,
       concat('Call ', seq, ' refused with ', reason, ': ',
              CASE reason WHEN 'NOT_FOUND' THEN 'the row to change does not exist'
                          WHEN 'NULL_KEY' THEN 'part of the key is null'
                          WHEN 'DUPLICATE_KEY' THEN 'a row with this key already exists'
                          ELSE 'there is no such procedure' END) AS message
FROM screened
WHERE reason IS NOT NULL
