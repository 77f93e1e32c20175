WITH writes AS (
    SELECT stmt_id, dept_id, proj_id, op
    FROM row_change
    WHERE table_name = 'dept_project' AND dept_id IS NOT NULL AND proj_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stmt_id, dept_id, proj_id ORDER BY change_id DESC) = 1
),
afterwards AS (
    SELECT stmt_id, dept_id FROM writes WHERE op <> 'delete'
    UNION ALL
    SELECT stmt_id, dept_id
    FROM (SELECT DISTINCT stmt_id, dept_id FROM writes WHERE op <> 'delete')
    JOIN dept_project USING (dept_id)
    ANTI JOIN writes USING (stmt_id, dept_id, proj_id)
)
SELECT stmt_id, dept_id, count(*) AS link_count, 'DEPARTMENT_QUOTA' AS reason, -20009 AS code
FROM afterwards
GROUP BY stmt_id, dept_id
HAVING count(*) > 3
