WITH requests AS (
    SELECT DISTINCT change_id, proj_id
    FROM row_change
    WHERE table_name = 'project' AND op = 'delete'
),
judged AS (
    SELECT change_id, proj_id,
           CASE WHEN proj_id IN (SELECT proj_id FROM project)
                 AND change_id = min(change_id) OVER (PARTITION BY proj_id) THEN 'DELETED'
                ELSE 'NOT_FOUND' END AS outcome
    FROM requests
)
SELECT change_id, proj_id, outcome,
       (SELECT count(*) FROM work_assignment a WHERE a.proj_id = j.proj_id AND outcome = 'DELETED')
           AS assignments_removed,
       (SELECT count(*) FROM dept_project l WHERE l.proj_id = j.proj_id AND outcome = 'DELETED')
           AS links_removed
FROM judged j
