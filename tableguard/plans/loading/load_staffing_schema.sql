WITH e AS (SELECT emp_id FROM src_employee WHERE emp_id IS NOT NULL),
d AS (SELECT dept_id FROM src_department WHERE dept_id IS NOT NULL),
p AS (SELECT proj_id FROM src_project WHERE proj_id IS NOT NULL),
report(constraint_name, checked_rows, violating_rows) AS (
    SELECT 'pk_employee', count(*), count(*) FILTER (emp_id IS NULL OR copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY emp_id) AS copies FROM src_employee)
    UNION ALL
    SELECT 'pk_department', count(*), count(*) FILTER (dept_id IS NULL OR copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY dept_id) AS copies FROM src_department)
    UNION ALL
    SELECT 'pk_project', count(*), count(*) FILTER (proj_id IS NULL OR copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY proj_id) AS copies FROM src_project)
    UNION ALL
    SELECT 'pk_assignment', count(*),
           count(*) FILTER (emp_id IS NULL OR proj_id IS NULL OR copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY emp_id, proj_id) AS copies FROM src_assignment)
    UNION ALL
    SELECT 'pk_dept_project', count(*),
           count(*) FILTER (dept_id IS NULL OR proj_id IS NULL OR copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY dept_id, proj_id) AS copies FROM src_dept_project)
    UNION ALL
    SELECT 'fk_employee_dept', count(*), count(dept_id) FILTER (dept_id NOT IN (FROM d))
    FROM src_employee
    UNION ALL
    SELECT 'fk_department_head', count(*), count(head_id) FILTER (head_id NOT IN (FROM e))
    FROM src_department
    UNION ALL
    SELECT 'fk_project_lead', count(*), count(lead_id) FILTER (lead_id NOT IN (FROM e))
    FROM src_project
    UNION ALL
    SELECT 'fk_assignment_emp', count(*), count(emp_id) FILTER (emp_id NOT IN (FROM e))
    FROM src_assignment
    UNION ALL
    SELECT 'fk_assignment_proj', count(*), count(proj_id) FILTER (proj_id NOT IN (FROM p))
    FROM src_assignment
    UNION ALL
    SELECT 'fk_dept_project_dept', count(*), count(dept_id) FILTER (dept_id NOT IN (FROM d))
    FROM src_dept_project
    UNION ALL
    SELECT 'fk_dept_project_proj', count(*), count(proj_id) FILTER (proj_id NOT IN (FROM p))
    FROM src_dept_project
)
SELECT *, violating_rows = 0 AS holds FROM report
