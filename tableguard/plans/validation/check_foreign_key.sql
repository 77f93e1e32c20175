WITH children(constraint_name, parent, id) AS (
    SELECT 'fk_employee_dept', 'department', dept_id FROM src_employee
    UNION ALL SELECT 'fk_department_head', 'employee', head_id FROM src_department
    UNION ALL SELECT 'fk_project_lead', 'employee', lead_id FROM src_project
    UNION ALL SELECT 'fk_assignment_emp', 'employee', emp_id FROM src_assignment
    UNION ALL SELECT 'fk_assignment_proj', 'project', proj_id FROM src_assignment
    UNION ALL SELECT 'fk_dept_project_dept', 'department', dept_id FROM src_dept_project
    UNION ALL SELECT 'fk_dept_project_proj', 'project', proj_id FROM src_dept_project
),
parents(parent, id) AS (
    SELECT 'employee', emp_id FROM src_employee
    UNION ALL SELECT 'department', dept_id FROM src_department
    UNION ALL SELECT 'project', proj_id FROM src_project
)
SELECT constraint_name, id AS missing_id, count(*) AS child_rows
FROM children ANTI JOIN parents USING (parent, id)
WHERE id IS NOT NULL
GROUP BY ALL
