WITH deletes AS (SELECT * FROM row_change WHERE op = 'delete'),
requested(table_name, parent_id) AS (
    SELECT table_name, emp_id FROM deletes SEMI JOIN employee USING (emp_id)
    WHERE table_name = 'employee'
    UNION
    SELECT table_name, dept_id FROM deletes SEMI JOIN department USING (dept_id)
    WHERE table_name = 'department'
    UNION
    SELECT table_name, proj_id FROM deletes SEMI JOIN project USING (proj_id)
    WHERE table_name = 'project'
),
children(table_name, parent_id, constraint_name) AS (
    SELECT 'employee', head_id, 'fk_department_head' FROM department
    UNION ALL SELECT 'employee', lead_id, 'fk_project_lead' FROM project
    UNION ALL SELECT 'employee', emp_id, 'fk_assignment_emp' FROM work_assignment
    UNION ALL SELECT 'department', dept_id, 'fk_employee_dept' FROM employee
    UNION ALL SELECT 'department', dept_id, 'fk_dept_project_dept' FROM dept_project
    UNION ALL SELECT 'project', proj_id, 'fk_assignment_proj' FROM work_assignment
    UNION ALL SELECT 'project', proj_id, 'fk_dept_project_proj' FROM dept_project
)
SELECT table_name, parent_id, constraint_name, count(*) AS child_rows
FROM requested JOIN children USING (table_name, parent_id)
GROUP BY ALL
