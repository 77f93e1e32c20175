SELECT emp_id, proj_id, hours
FROM work_assignment
WHERE (hours <= 0) IS NOT TRUE
