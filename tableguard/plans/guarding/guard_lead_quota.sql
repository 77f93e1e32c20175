WITH writes AS (
    SELECT stmt_id, proj_id, lead_id
    FROM row_change
    WHERE table_name = 'project' AND proj_id IS NOT NULL
      AND (op = 'insert' OR (op = 'update' AND list_contains(set_columns, 'lead_id')))
    QUALIFY row_number() OVER (PARTITION BY stmt_id, proj_id ORDER BY change_id DESC) = 1
),
afterwards AS (
    SELECT stmt_id, lead_id FROM writes WHERE lead_id IS NOT NULL
    UNION ALL
    SELECT stmt_id, lead_id
    FROM (SELECT DISTINCT stmt_id, lead_id FROM writes)
    JOIN project USING (lead_id)
    ANTI JOIN writes USING (stmt_id, proj_id)
)
SELECT stmt_id, lead_id, count(*) AS project_count, 'LEAD_QUOTA' AS reason, -20008 AS code
FROM afterwards
GROUP BY stmt_id, lead_id
HAVING count(*) > 3
