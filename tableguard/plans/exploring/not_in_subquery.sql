SELECT 'all_leads' AS test_name, emp_id
FROM employee WHERE emp_id NOT IN (SELECT lead_id FROM project)
UNION ALL
SELECT 'named_leads', emp_id
FROM employee WHERE emp_id NOT IN (SELECT lead_id FROM project WHERE lead_id IS NOT NULL)
UNION ALL
SELECT 'linked_departments', emp_id
FROM employee WHERE dept_id NOT IN (SELECT dept_id FROM dept_project)
