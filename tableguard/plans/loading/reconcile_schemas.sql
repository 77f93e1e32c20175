WITH sides(upstream, table_name, emp_id, dept_id, proj_id, null_key, names, cells) AS (
    SELECT upstream, 'employee', emp_id, NULL::BIGINT, NULL::BIGINT, emp_id IS NULL,
           ['emp_name', 'weekly_hours', 'dept_id'], [emp_name, weekly_hours::VARCHAR, dept_id::VARCHAR]
    FROM (SELECT true AS upstream, * FROM src_employee
          UNION ALL SELECT false, * EXCLUDE (salary) FROM employee)
    UNION ALL
    SELECT upstream, 'department', NULL, dept_id, NULL, dept_id IS NULL,
           ['dept_name', 'head_id'], [dept_name, head_id::VARCHAR]
    FROM (SELECT true AS upstream, * FROM src_department UNION ALL SELECT false, * FROM department)
    UNION ALL
    SELECT upstream, 'project', NULL, NULL, proj_id, proj_id IS NULL,
           ['proj_name', 'lead_id'], [proj_name, lead_id::VARCHAR]
    FROM (SELECT true AS upstream, * FROM src_project UNION ALL SELECT false, * FROM project)
    UNION ALL
    SELECT upstream, 'work_assignment', emp_id, NULL, proj_id, emp_id IS NULL OR proj_id IS NULL,
           ['hours'], [hours::VARCHAR]
    FROM (SELECT true AS upstream, * FROM src_assignment UNION ALL SELECT false, * FROM work_assignment)
    UNION ALL
    SELECT upstream, 'dept_project', NULL, dept_id, proj_id, dept_id IS NULL OR proj_id IS NULL, [], []
    FROM (SELECT true AS upstream, * FROM src_dept_project UNION ALL SELECT false, * FROM dept_project)
), keys AS (
    SELECT table_name, emp_id, dept_id, proj_id, names,
           any_value(cells) FILTER (upstream) AS source_cells,
           any_value(cells) FILTER (NOT upstream) AS stored_cells,
           count(*) FILTER (upstream) AS source_rows,
           CASE WHEN null_key THEN 'NULL_KEY'
                WHEN count(DISTINCT cells) FILTER (upstream) > 1 THEN 'DUPLICATE_KEY'
                WHEN bool_and(upstream) THEN 'ONLY_IN_SOURCE'
                WHEN NOT bool_or(upstream) THEN 'ONLY_IN_STORED' END AS finding
    FROM sides
    GROUP BY table_name, emp_id, dept_id, proj_id, null_key, names
)
SELECT table_name, emp_id, dept_id, proj_id, NULL::VARCHAR AS column_name, finding,
       NULL::VARCHAR AS source_value, NULL::VARCHAR AS stored_value, source_rows
FROM keys
WHERE finding IS NOT NULL
UNION ALL
SELECT table_name, emp_id, dept_id, proj_id, names[n], 'DIFFERENT',
       source_cells[n], stored_cells[n], source_rows
FROM keys, unnest(range(1, len(names) + 1)) AS numbers(n)
WHERE finding IS NULL AND source_cells[n] IS DISTINCT FROM stored_cells[n]
