WITH upstream AS (
    SELECT 'src_employee' AS table_name, 'employee' AS short_name, emp_id, emp_name AS name,
           weekly_hours, weekly_hours AS hours, dept_id AS dept_ref, emp_id IS NULL AS null_key
    FROM src_employee
    UNION ALL BY NAME
    SELECT 'src_department' AS table_name, 'department' AS short_name, dept_id, dept_name AS name,
           head_id AS emp_ref, 'head' AS emp_role, dept_id IS NULL AS null_key
    FROM src_department
    UNION ALL BY NAME
    SELECT 'src_project' AS table_name, 'project' AS short_name, proj_id, proj_name AS name,
           lead_id AS emp_ref, 'lead' AS emp_role, proj_id IS NULL AS null_key
    FROM src_project
    UNION ALL BY NAME
    SELECT 'src_assignment' AS table_name, 'assignment' AS short_name, *, emp_id AS emp_ref,
           'emp' AS emp_role, proj_id AS proj_ref, emp_id IS NULL OR proj_id IS NULL AS null_key
    FROM src_assignment
    UNION ALL BY NAME
    SELECT 'src_dept_project' AS table_name, 'dept_project' AS short_name, *, dept_id AS dept_ref,
           proj_id AS proj_ref, dept_id IS NULL OR proj_id IS NULL AS null_key
    FROM src_dept_project
),
offending AS (
    SELECT 'pk_' || short_name AS rule_name, if(null_key, 'NULL_KEY', 'DUPLICATE_KEY') AS reason, *
    FROM upstream
    QUALIFY null_key OR count(*) OVER (PARTITION BY table_name, emp_id, dept_id, proj_id) > 1
    UNION ALL
    SELECT 'fk_' || short_name || '_' || emp_role, 'MISSING_PARENT', *
    FROM upstream ANTI JOIN src_employee e ON e.emp_id = emp_ref WHERE emp_ref IS NOT NULL
    UNION ALL
    SELECT 'fk_' || short_name || '_dept', 'MISSING_PARENT', *
    FROM upstream ANTI JOIN src_department d ON d.dept_id = dept_ref WHERE dept_ref IS NOT NULL
    UNION ALL
    SELECT 'fk_' || short_name || '_proj', 'MISSING_PARENT', *
    FROM upstream ANTI JOIN src_project p ON p.proj_id = proj_ref WHERE proj_ref IS NOT NULL
    UNION ALL SELECT 'max_weekly_hours', 'CHECK_FAILED', * FROM upstream WHERE weekly_hours > 35
    UNION ALL
    SELECT 'hours_width', 'NUMBER_TOO_WIDE', * FROM upstream WHERE hours NOT BETWEEN -99 AND 99
    UNION ALL SELECT 'name_width', 'STRING_TOO_LONG', * FROM upstream WHERE length(name) > 30
)
SELECT rule_name, table_name, emp_id, dept_id, proj_id, reason, count(*) AS row_count
FROM offending
GROUP BY ALL
