WITH requests AS (
    SELECT DISTINCT change_id, emp_id
    FROM row_change
    WHERE table_name = 'employee' AND op = 'delete'
),
judged AS (
    SELECT change_id, emp_id,
           CASE WHEN NOT EXISTS (SELECT 1 FROM employee e WHERE e.emp_id = r.emp_id)
                    THEN 'NOT_FOUND'
                WHEN emp_id IN (SELECT head_id FROM department UNION SELECT lead_id FROM project)
                    THEN 'STILL_REFERENCED'
                WHEN change_id > min(change_id) OVER (PARTITION BY emp_id) THEN 'NOT_FOUND'
                ELSE 'DELETED' END AS outcome
    FROM requests r
)
SELECT change_id, emp_id, outcome,
       CASE WHEN outcome = 'STILL_REFERENCED' THEN -20003 END AS code,
       (SELECT count(*) FROM work_assignment a WHERE a.emp_id = j.emp_id AND outcome = 'DELETED')
           AS assignments_removed
FROM judged j
