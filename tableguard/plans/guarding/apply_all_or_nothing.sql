WITH log AS (SELECT * EXCLUDE (new_row), new_row.* FROM row_change),
versions AS (
    SELECT * FROM log
    UNION ALL BY NAME SELECT 'employee' AS table_name, * FROM employee
    UNION ALL BY NAME SELECT 'department' AS table_name, * FROM department
    UNION ALL BY NAME SELECT 'project' AS table_name, * FROM project
    UNION ALL BY NAME SELECT 'work_assignment' AS table_name, * FROM work_assignment
    UNION ALL BY NAME SELECT 'dept_project' AS table_name, * FROM dept_project
),
candidate AS (
    SELECT *, CASE table_name WHEN 'employee' THEN [emp_id] WHEN 'department' THEN [dept_id]
                              WHEN 'project' THEN [proj_id]
                              WHEN 'work_assignment' THEN [emp_id, proj_id]
                              WHEN 'dept_project' THEN [dept_id, proj_id] END AS row_key
    FROM versions
    WHERE list_count(row_key) = len(row_key)
    WINDOW newest_first AS (PARTITION BY table_name, row_key ORDER BY change_id DESC NULLS LAST)
    QUALIFY row_number() OVER newest_first = 1
        AND op IS DISTINCT FROM 'delete'
),
e AS (FROM candidate WHERE table_name = 'employee'),
d AS (FROM candidate WHERE table_name = 'department'),
p AS (FROM candidate WHERE table_name = 'project'),
a AS (FROM candidate WHERE table_name = 'work_assignment'),
l AS (FROM candidate WHERE table_name = 'dept_project'),
counts(table_name, stored_rows, candidate_rows, broken_rows) AS (
    SELECT 'employee', (SELECT count(*) FROM employee), count(*),
           count(*) FILTER ((dept_id IS NOT NULL AND dept_id NOT IN (SELECT dept_id FROM d))
                            OR weekly_hours > 35
                            OR weekly_hours < (SELECT sum(hours) FROM a WHERE a.emp_id = e.emp_id))
    FROM e
    UNION ALL
    SELECT 'department', (SELECT count(*) FROM department), count(*),
           count(head_id) FILTER (head_id NOT IN (SELECT emp_id FROM e))
    FROM d
    UNION ALL
    SELECT 'project', (SELECT count(*) FROM project), count(*),
           count(lead_id) FILTER (lead_id NOT IN (SELECT emp_id FROM e)
                                  OR (SELECT count(*) FROM p o WHERE o.lead_id = p.lead_id) > 3)
    FROM p
    UNION ALL
    SELECT 'work_assignment', (SELECT count(*) FROM work_assignment), count(*),
           count(*) FILTER (emp_id NOT IN (SELECT emp_id FROM e)
                            OR proj_id NOT IN (SELECT proj_id FROM p))
    FROM a
    UNION ALL
    SELECT 'dept_project', (SELECT count(*) FROM dept_project), count(*),
           count(*) FILTER (dept_id NOT IN (SELECT dept_id FROM d)
                            OR proj_id NOT IN (SELECT proj_id FROM p)
                            OR (SELECT count(*) FROM l o WHERE o.dept_id = l.dept_id) > 3)
    FROM l
)
SELECT *, sum(broken_rows) OVER () = 0 AS published,
       if(published, candidate_rows, stored_rows) AS final_rows
FROM counts
