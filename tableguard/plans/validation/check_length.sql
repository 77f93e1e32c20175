WITH named(table_name, row_id, bad_value) AS (
    SELECT 'src_employee', emp_id, emp_name FROM src_employee
    UNION ALL SELECT 'src_department', dept_id, dept_name FROM src_department
    UNION ALL SELECT 'src_project', proj_id, proj_name FROM src_project
)
SELECT *, length(bad_value)::INTEGER AS name_length FROM named WHERE name_length > 30
